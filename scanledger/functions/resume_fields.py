"""Extract contact details, skills and education from CV text."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, lower, split, transform, when

from scanledger.functions.expressions import bind
from scanledger.functions.text import first_match, java_pattern, strip

# Contact detail patterns. Profile links match both the real domains and their .example equivalents.
EMAIL = r"[\w.-]+@[\w.-]+"
TUNISIAN_PHONE = r"\+216[\s-]?\d{2}[\s-]?\d{3}[\s-]?\d{3}"
PROFILE_LINKS = {
    "linkedin": r"https?://(?:www\.)?linkedin\.(?:com|example)/in/[^\s,]+",
    "github": r"https?://(?:www\.)?github\.(?:com|example)/[^\s,]+",
}

# Skills that recruiters look for, in the order they are listed in profiles.
SKILLS = (
    "Python",
    "Java",
    "C",
    "C++",
    "R",
    "SQL",
    "NoSQL",
    "MongoDB",
    "MySQL",
    "Spark",
    "Hadoop",
    "Hive",
    "Scikit-learn",
    "Pandas",
    "Power BI",
    "React",
    "Node.js",
    "Symfony",
    "Flutter",
    "Android",
    "Azure",
    "Linux",
)

# Keywords that identify education-related lines.
EDUCATION_KEYWORDS = (
    "ESPRIT",
    "Manouba",
    "Université",
    "Licence",
    "Diploma",
    "Engineering",
    "Applied",
    "Cycle",
    "Baccalaureate",
)


def first_email(text: Column) -> Column:
    """Extract the first token that matches the email address pattern."""
    # Anchoring at token starts finds the same match in linear time.
    return first_match(text, rf"(?<![\w.-]){EMAIL}")


def first_phone(text: Column, pattern: str = TUNISIAN_PHONE) -> Column:
    """Extract the first phone number."""
    return first_match(text, pattern)


def extract_profile_links(text: Column) -> list[Column]:
    """Extract the first LinkedIn URL and the first GitHub URL as columns named after each site."""
    return [
        first_match(text, pattern).alias(site)
        for site, pattern in PROFILE_LINKS.items()
    ]


def match_skills(
    text: Column, vocabulary: Sequence[str] = SKILLS, whole_word: bool = False
) -> Column:
    """Return the terms found in the text (case-insensitive), in vocabulary order.

    Uses substring matching unless ``whole_word`` is set, so by default "JavaScript" matches Java, C and R.
    """

    def contains_term(text_lower: Column, term: str) -> Column:
        if not whole_word:
            return text_lower.contains(term)
        return text_lower.contains(term) & text_lower.rlike(
            java_pattern(rf"(?:\A|[^\w+#]){re.escape(term)}(?![\w+#])")
        )

    def find_terms(text_lower: Column) -> Column:
        return array_compact(
            array(
                *(
                    when(contains_term(text_lower, term.lower()), term)
                    for term in vocabulary
                )
            )
        )

    return bind(lower(text), find_terms)


def keyword_lines(
    text: Column, keywords: Sequence[str] = EDUCATION_KEYWORDS, count: int = 3
) -> Column:
    """Return the first ``count`` lines containing a keyword (case-insensitive), stripped. Duplicates are kept."""
    keyword_pattern = (
        "|".join(re.escape(keyword.lower()) for keyword in keywords) or "(?!)"
    )
    lines = F.filter(split(text, "\n"), lambda line: lower(line).rlike(keyword_pattern))
    return transform(F.slice(lines, 1, count), strip)
