"""Jobs that process resumes from scanned files or the ``cv_pages`` table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from scanledger.operators import entities, ocr, resumes
from scanledger.sources.csv_files import snapshot_name, write_snapshot
from scanledger.sources.inputs import DataSource, read_pdfs, read_table
from scanledger.sources.outputs import Destination, Output, open_output
from scanledger.workspace import stage

PROFILE_FILE = "cv_extraits"


def mine_resumes(
    spark: SparkSession,
    data: DataSource,
    output: Destination = None,
    recognizer: ocr.Recognizer = ocr.read_text_pages,
    prefix: str = "cv/",
    run_id: str | None = None,
    settings: ocr.Settings = None,
) -> DataFrame:
    """Run OCR on scanned resumes, extract contacts, skills and education, and write a dated CSV snapshot."""
    out = open_output(spark, output)
    pdfs = read_pdfs(spark, data, prefix, ignore_case=False).drop("modified_at")
    documents = ocr.concat_document_pages(
        ocr.recognize_documents(pdfs, recognizer, settings), " "
    )
    profiles = _build_and_count_profiles(
        documents.withColumnRenamed("doc_id", "fichier"), out
    )
    write_snapshot(
        profiles.toDF(*resumes.PROFILE_HEADER),
        out.folder,
        PROFILE_FILE,
        run_id,
        out.single_files,
    )
    return profiles


def publish_resume_profiles(
    spark: SparkSession,
    data: DataSource,
    output: Destination = None,
    run_id: str | None = None,
) -> DataFrame:
    """Build profiles from resume OCR pages and publish them as a single file, ``cv_extraits_<run id>.csv``."""
    out = open_output(spark, output)
    profiles = _build_and_count_profiles(
        resumes.assemble_resume_documents(read_table(spark, data, "cv_pages")), out
    )
    out.publish_csv(
        f"{snapshot_name(PROFILE_FILE, run_id)}.csv",
        profiles.toDF(*resumes.PROFILE_HEADER),
    )
    return profiles


def assemble_resumes(spark: SparkSession, data: DataSource) -> DataFrame:
    """Reassemble resumes from their pages and flag documents that failed or have missing pages."""
    return resumes.check_resume_completeness(read_table(spark, data, "cv_pages"))


def resume_skill_mentions(spark: SparkSession, data: DataSource) -> DataFrame:
    """Index resumes by skill, distinguishing true mentions from substring matches such as Java in JavaScript."""
    return resumes.extract_skill_mentions(read_table(spark, data, "cv_pages"))


def skill_pairs(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find pairs of skills that co-occur in resumes and compute their lift."""
    return resumes.skill_pairs(read_table(spark, data, "cv_pages"))


def shortlist_candidates(
    spark: SparkSession,
    data: DataSource,
    vacancies: Mapping[str, Sequence[str]] = resumes.VACANCIES,
    length: int = 20,
) -> DataFrame:
    """Shortlist the resumes that match the most required skills for each vacancy."""
    return resumes.shortlist_resumes(
        read_table(spark, data, "cv_pages"), vacancies, length
    )


def resolve_candidates(spark: SparkSession, data: DataSource) -> DataFrame:
    """Cluster resumes from the same candidate by shared email addresses and phone numbers."""
    return entities.resolve_candidates(read_table(spark, data, "cv_pages"))


def _build_and_count_profiles(documents: DataFrame, out: Output) -> DataFrame:
    profiles = stage(resumes.mine_resumes(documents, keep=["error"]))
    out.report(
        "resumes", **resumes.count_processed_documents(profiles).first().asDict()
    )
    return profiles.drop("error")
