"""Extract profiles, skills and shortlists from resumes.

A *documents* table has ``fichier`` (the file name), the full ``text`` and an ``error`` for failed documents.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    substring_index,
    when,
)

from scanledger.functions.resume_fields import (
    SKILLS,
    first_email,
    first_phone,
    keyword_lines,
    match_skills,
    extract_profile_links,
)
from scanledger.functions.text import flatten_text, join_values, null_if_empty
from scanledger.operators.ocr import (
    assemble_documents,
    format_failure_text,
    aggregate_page_text,
)
from scanledger.operators.pages import PAGES_PER_SECTION
from scanledger.operators.ranking import get_top_n_rows
from scanledger.workspace import checkpoint

# Header row of the profile output files.
PROFILE_HEADER = (
    "Fichier",
    "Email",
    "Téléphone",
    "LinkedIn",
    "GitHub",
    "Compétences",
    "Formations",
    "Texte_Complet",
)

# Required skills for each open position.
VACANCIES = {
    "data": ("Python", "SQL", "Spark", "Hadoop", "Hive"),
    "web": ("React", "Node.js", "Symfony", "MySQL", "MongoDB"),
    "mobile": ("Android", "Flutter", "Java"),
}

_MAX_PHONE_TOKENS = 4


def assemble_resume_documents(cv_pages: DataFrame) -> DataFrame:
    """Concatenate each resume's pages with spaces. Missing pages are allowed, but any failed page fails the resume."""
    return assemble_documents(cv_pages, " ", key="fichier")


def search_resumes(
    cv_pages: DataFrame, max_words: int, **finders: Callable[[Column], Column]
) -> DataFrame:
    """Return each finder's distinct matches per resume, earlier pages first. Failed resumes are excluded.

    A finder maps text to an array of matches, each at most ``max_words`` space-separated words long.
    To avoid collecting a whole resume, each section of pages and each section boundary is searched separately.
    """
    text = col("text")
    section_id = floor(col("page_no") / PAGES_PER_SECTION).alias("section")
    sections = (
        cv_pages.groupBy("fichier", section_id)
        .agg(aggregate_page_text(" ").alias("text"), count("error").alias("errors"))
        .withColumns({name: finder(text) for name, finder in finders.items()})
        .withColumns(
            {
                "head": substring_index(text, " ", max_words),
                "tail": substring_index(text, " ", -max_words),
            }
        )
    )
    next_heads = collect_list("head").over(
        Window.partitionBy("fichier").orderBy("section").rowsBetween(1, max_words)
    )
    boundary_text = concat_ws(
        " ", "tail", substring_index(array_join(next_heads, " "), " ", max_words)
    )

    def collect_matches(name: str) -> Column:
        return array_distinct(
            flatten(sort_array(collect_list(struct("section", name)))[name])
        ).alias(name)

    return (
        sections.withColumn("seam", boundary_text)
        .withColumns(
            {
                name: concat(name, finder(col("seam")))
                for name, finder in finders.items()
            }
        )
        .groupBy("fichier")
        .agg(F.sum("errors").alias("errors"), *map(collect_matches, finders))
        .filter("errors = 0")
        .drop("errors")
    )


def extract_resume_contacts(cv_pages: DataFrame) -> DataFrame:
    """Extract the first ``email`` and ``telephone`` from each resume, excluding failed resumes."""
    matches = search_resumes(
        cv_pages,
        _MAX_PHONE_TOKENS,
        email=_as_array_finder(first_email),
        telephone=_as_array_finder(first_phone),
    )
    return matches.withColumns({name: get(name, 0) for name in ("email", "telephone")})


def check_resume_completeness(cv_pages: DataFrame) -> DataFrame:
    """Return each resume's text, present and missing page counts, and ``status``: failed, incomplete or complete."""
    documents = cv_pages.groupBy("fichier").agg(
        collect_set("page_no").alias("present"),
        greatest(F.max("page_count"), lit(0)).alias("expected"),
        (count("error") > 0).alias("failed"),
        aggregate_page_text(" ").alias("text"),
    )
    num_missing = col("expected") - size(
        F.filter("present", lambda page_no: page_no.between(1, col("expected")))
    )
    return documents.select(
        "fichier",
        size("present").alias("pages_present"),
        num_missing.alias("pages_missing"),
        when(col("failed"), "failed")
        .when(num_missing > 0, "incomplete")
        .otherwise("complete")
        .alias("status"),
        when(~col("failed"), col("text")).alias("text"),
    )


def mine_resumes(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Extract one profile per document, retaining the ``keep`` columns. On failure, the error replaces the text."""
    text = col("text")
    return documents.select(
        "fichier",
        first_email(text).alias("email"),
        first_phone(text).alias("telephone"),
        *extract_profile_links(text),
        join_values(match_skills(text), ", ").alias("competences"),
        join_values(keyword_lines(text), " | ").alias("formations"),
        coalesce(
            format_failure_text(col("error")), null_if_empty(flatten_text(text))
        ).alias("texte_complet"),
        *keep,
    )


def count_processed_documents(documents: DataFrame) -> DataFrame:
    """Return one row with the counts of ``processed`` documents (including failures) and ``failed`` documents."""
    return documents.agg(count("*").alias("processed"), count("error").alias("failed"))


def extract_skill_mentions(
    cv_pages: DataFrame, vocabulary: Sequence[str] = SKILLS
) -> DataFrame:
    """Return one row per resume and matched skill, with ``whole_word`` false for substring-only matches."""
    matches = _search_with_skills(
        cv_pages, vocabulary, mentioned=partial(match_skills, vocabulary=vocabulary)
    )
    whole_word = array_contains("skills", col("skill"))
    return matches.withColumn("skill", explode("mentioned")).select(
        "fichier", "skill", whole_word.alias("whole_word")
    )


def skill_pairs(cv_pages: DataFrame, vocabulary: Sequence[str] = SKILLS) -> DataFrame:
    """Compute the co-occurrence count and ``lift`` of each skill pair across resumes.

    Resumes are pre-aggregated by skill set, so pairs are generated once per distinct set,
    and the vocabulary size bounds the number of pairs per set.
    """
    by_skills = _search_with_skills(cv_pages, vocabulary).groupBy(
        sort_array("skills").alias("skills")
    )
    skill_sets = checkpoint(by_skills.agg(count("*").alias("resumes")))
    exploded = skill_sets.select("*", posexplode("skills").alias("place", "skill_b"))
    skill_counts = exploded.groupBy("skill_b").agg(F.sum("resumes").alias("b_count"))
    pair_counts = (
        exploded.withColumn("skill_a", explode(F.slice("skills", 1, col("place"))))
        .groupBy("skill_a", "skill_b")
        .agg(F.sum("resumes").alias("both_count"))
    )
    resume_count = skill_sets.agg(F.sum("resumes")).scalar()
    lift = col("both_count") / col("a_count") * resume_count / col("b_count")
    return (
        pair_counts.join(skill_counts.toDF("skill_a", "a_count"), "skill_a")
        .join(skill_counts, "skill_b")
        .select(
            "skill_a", "skill_b", "both_count", "a_count", "b_count", lift.alias("lift")
        )
    )


def shortlist_resumes(
    cv_pages: DataFrame,
    vacancies: Mapping[str, Sequence[str]] = VACANCIES,
    length: int = 20,
) -> DataFrame:
    """Return the top resumes per vacancy, ranked by required skills matched, then by total skill count."""
    vocabulary = list(
        dict.fromkeys(
            [*SKILLS, *(skill for required in vacancies.values() for skill in required)]
        )
    )
    scores = [
        struct(
            lit(name).alias("vacancy"),
            size(array_intersect("skills", lit(list(required)))).alias("matched"),
        )
        for name, required in vacancies.items()
    ]
    email = get("email", 0).alias("email")
    skill_count = size("skills").alias("skill_count")
    matches = (
        _search_with_skills(cv_pages, vocabulary, email=_as_array_finder(first_email))
        .select("fichier", email, skill_count, inline(array(*scores)))
        .filter("matched > 0")
    )
    shortlist = get_top_n_rows(
        matches,
        [desc("matched"), desc("skill_count"), "fichier"],
        length,
        by=["vacancy"],
    )
    return shortlist.select(
        "vacancy", "rank", "fichier", "matched", "skill_count", "email"
    )


def _search_with_skills(
    cv_pages: DataFrame,
    vocabulary: Sequence[str],
    **finders: Callable[[Column], Column]
) -> DataFrame:
    """Run `search_resumes` with an additional finder for whole-word ``skills`` matches."""
    max_words = 1 + max((term.count(" ") for term in vocabulary), default=0)
    skill_finder = partial(match_skills, vocabulary=vocabulary, whole_word=True)
    return search_resumes(cv_pages, max_words, skills=skill_finder, **finders)


def _as_array_finder(
    find_first: Callable[[Column], Column],
) -> Callable[[Column], Column]:
    return lambda text: array_compact(array(find_first(text)))
