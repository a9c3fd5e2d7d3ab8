"""S3 operations that pyarrow does not support: paginated listing and server-side object concatenation.

Both require ``boto3``, which is imported lazily.
"""

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyarrow import fs
from pyspark.sql import SparkSession

# S3 multipart upload limit. Every part except the last must also be at least 5 MiB.
MAX_PARTS = 10_000

_MAX_CONCURRENT_COPIES = 32


@dataclass(frozen=True)
class S3:
    """An S3 endpoint and credentials. None falls back to the default AWS lookup. Paths are ``bucket/key``."""

    endpoint: str | None
    access_key: str | None = field(repr=False)
    secret_key: str | None = field(repr=False)

    @classmethod
    def of(cls, spark: SparkSession) -> "S3":
        """Create an instance from the session's S3A configuration."""
        names = ("endpoint", "access.key", "secret.key")
        return cls(
            *(spark.conf.get(f"spark.hadoop.fs.s3a.{name}", None) for name in names)
        )

    def file_system(self) -> fs.FileSystem:
        """Return a pyarrow filesystem for reading and writing individual objects."""
        return fs.S3FileSystem(
            endpoint_override=self.endpoint,
            access_key=self.access_key,
            secret_key=self.secret_key,
        )

    def entries(self, folder: str, name_prefix: str) -> Iterator[dict]:
        """Yield a folder's objects and subfolders whose names start with ``name_prefix``, using pagination."""
        bucket, _, prefix = f"{folder}/{name_prefix}".partition("/")
        pages = (
            self._client()
            .get_paginator("list_objects_v2")
            .paginate(Bucket=bucket, Prefix=prefix, Delimiter="/")
        )
        for page in pages:
            for subfolder in page.get("CommonPrefixes", ()):
                yield {
                    "path": f"{bucket}/{subfolder['Prefix'][:-1]}",
                    "is_folder": True,
                }
            for obj in page.get("Contents", ()):
                if not obj["Key"].endswith("/"):
                    path = f"{bucket}/{obj['Key']}"
                    modified_at = obj["LastModified"]
                    yield {
                        "path": path,
                        "is_folder": False,
                        "modified_at": modified_at,
                        "size": obj["Size"],
                    }

    def join(self, parts: Sequence[str], target: str) -> None:
        """Atomically concatenate objects into ``target`` with a server-side multipart copy."""
        client, (bucket, _, key) = self._client(), target.partition("/")
        upload_args = {"Bucket": bucket, "Key": key}
        upload_args["UploadId"] = client.create_multipart_upload(**upload_args)[
            "UploadId"
        ]

        def copy_part(part_number: int, part_path: str) -> dict:
            source = dict(zip(("Bucket", "Key"), part_path.split("/", 1)))
            response = client.upload_part_copy(
                **upload_args, PartNumber=part_number, CopySource=source
            )
            return {
                "PartNumber": part_number,
                "ETag": response["CopyPartResult"]["ETag"],
            }

        try:
            with ThreadPoolExecutor(_MAX_CONCURRENT_COPIES) as pool:
                copied_parts = list(
                    pool.map(copy_part, range(1, len(parts) + 1), parts)
                )
            client.complete_multipart_upload(
                **upload_args, MultipartUpload={"Parts": copied_parts}
            )
        except BaseException:
            client.abort_multipart_upload(**upload_args)
            raise

    def _client(self):
        import boto3

        url = (
            self.endpoint
            if not self.endpoint or "://" in self.endpoint
            else f"https://{self.endpoint}"
        )
        credentials = {
            "aws_access_key_id": self.access_key,
            "aws_secret_access_key": self.secret_key,
        }
        return boto3.client("s3", endpoint_url=url, **credentials)
