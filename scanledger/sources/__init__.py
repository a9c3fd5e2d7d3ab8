"""Readers and writers. Paths may be any URI that Hadoop resolves: local, ``hdfs://`` or ``s3a://``."""
