"""SQL definitions of the jobs in `scanledger.plans.resumes`."""

from scanledger.functions.resume_fields import EDUCATION_KEYWORDS, SKILLS
from scanledger.operators.resumes import VACANCIES
from scanledger.plans.sql.common import (
    extract_group,
    char_class,
    find_connected_components,
    strip,
)
from scanledger.plans.sql.scans import PDFS

_ADDRESS_PART, _GAP, _IN_LINK, _EDGE = map(
    char_class, (r"\w.-", r"\s-", r"^\s,", r"^\w+#")
)
_EMAIL = extract_group("text", f"{_ADDRESS_PART}+@{_ADDRESS_PART}+", 0)
_PHONE = extract_group("text", rf"\+216{_GAP}?\d\d{_GAP}?\d\d\d{_GAP}?\d\d\d", 0)
_LINKEDIN = extract_group(
    "text", rf"https?://(www\.)?linkedin\.(com|example)/in/{_IN_LINK}+", 0
)
_GITHUB = extract_group(
    "text", rf"https?://(www\.)?github\.(com|example)/{_IN_LINK}+", 0
)

_DOCUMENTS = """(
    SELECT fichier, first(error ORDER BY page_no) FILTER (error IS NOT NULL) AS failure,
        if(failure IS NULL, string_agg(coalesce(p.text, ''), ' ' ORDER BY page_no), NULL) AS text,
        list(page_no) AS present, greatest(max(page_count), 0) AS expected
    FROM (SELECT DISTINCT * FROM cv_pages) p GROUP BY fichier
)"""

_PROFILE = f"""
SELECT fichier, {_EMAIL} AS email, {_PHONE} AS telephone, {_LINKEDIN} AS linkedin, {_GITHUB} AS github,
    nullif(array_to_string([s FOR s IN {list(SKILLS)} IF contains(lower(text), lower(s))], ', '), '') AS competences,
    nullif(array_to_string([
        {strip('line')} FOR line IN string_split(text, chr(10))
        IF regexp_matches(lower(line), '{'|'.join(EDUCATION_KEYWORDS).lower()}')
    ][:3], ' | '), '') AS formations,
    coalesce('Erreur: ' || failure, nullif(replace(text, chr(10), ' '), '')) AS texte_complet
"""

MINE_RESUMES = f"""
{_PROFILE} FROM (
    SELECT object_key AS fichier, array_to_string(pages, ' ') AS text, if(pages IS NULL, 'unreadable', NULL) AS failure
    FROM {PDFS} WHERE object_key LIKE 'cv/%.pdf'
)
"""

PUBLISH_RESUME_PROFILES = f"{_PROFILE} FROM {_DOCUMENTS}"

ASSEMBLE_RESUMES = f"""
SELECT fichier, len(present)::INTEGER AS pages_present,
    (expected - len([n FOR n IN present IF n BETWEEN 1 AND expected]))::INTEGER AS pages_missing,
    CASE WHEN failure IS NOT NULL THEN 'failed' WHEN pages_missing > 0 THEN 'incomplete' ELSE 'complete' END AS status,
    text
FROM {_DOCUMENTS}
"""

RESUME_SKILL_MENTIONS = f"""
SELECT fichier, skill,
    regexp_matches(' ' || lower(text) || ' ', '{_EDGE}' || regexp_escape(lower(skill)) || '{_EDGE}') AS whole_word
FROM (SELECT *, unnest({list(SKILLS)}) AS skill FROM {_DOCUMENTS}) WHERE contains(lower(text), lower(skill))
"""

SKILL_PAIRS = f"""
WITH held AS (SELECT *, count(*) OVER (PARTITION BY skill) AS holders FROM ({RESUME_SKILL_MENTIONS}) WHERE whole_word)
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS both_count, a.holders AS a_count, b.holders AS b_count,
    count(*) * (SELECT count(text) FROM {_DOCUMENTS}) / (a.holders * b.holders) AS lift
FROM held a JOIN held b USING (fichier) WHERE a.skill < b.skill GROUP BY a.skill, b.skill, a.holders, b.holders
"""

_VACANCY_SKILL_VALUES = ", ".join(
    str((vacancy, skill)) for vacancy, skills in VACANCIES.items() for skill in skills
)

SHORTLIST_CANDIDATES = f"""
WITH held AS (
    SELECT *, (count(*) OVER (PARTITION BY fichier))::INTEGER AS skill_count
    FROM ({RESUME_SKILL_MENTIONS}) WHERE whole_word
),
scored AS (
    SELECT vacancy, fichier, skill_count, count(*)::INTEGER AS matched
    FROM held JOIN (VALUES {_VACANCY_SKILL_VALUES}) wanted (vacancy, skill) USING (skill) GROUP BY ALL
)
SELECT vacancy,
    row_number() OVER (PARTITION BY vacancy ORDER BY matched DESC, skill_count DESC, fichier)::INTEGER AS rank,
    fichier, matched, skill_count, {_EMAIL} AS email
FROM scored JOIN {_DOCUMENTS} USING (fichier) QUALIFY rank <= 20
"""

_CONTACT_KEYS = rf"""
SELECT fichier AS member, unnest([rtrim(lower({_EMAIL}), '.'), regexp_replace({_PHONE}, '\D', '', 'g')]) AS key
FROM {_DOCUMENTS} WHERE failure IS NULL
"""

RESOLVE_CANDIDATES = f"""
SELECT member AS fichier, smallest AS candidate, count(*) OVER (PARTITION BY smallest) AS cv_count
FROM {find_connected_components(_CONTACT_KEYS, 20)}
"""
