"""SQL definitions of the jobs in `scanledger.plans.students`."""

from scanledger.plans.sql.common import parse_csv_lines, parse_integer, number

_STUDENT_COLUMNS = "student_id, full_name, age, gpa, interested_domain, future_career, python_level, sql_level, java_level"

_RECORDS = f"""(
    SELECT file_name, line_no, {parse_integer('fields[1]', 'BIGINT')} AS student_id, fields[2] AS full_name,
        {parse_integer('fields[3]', 'INTEGER')} AS age, if(isfinite(grade), grade, NULL) AS gpa,
        fields[5] AS interested_domain, fields[6] AS future_career,
        codes[7] AS python_level, codes[8] AS sql_level, codes[9] AS java_level,
        CASE WHEN list_count(fields[1:9]) < 9 OR student_id IS NULL OR age IS NULL OR gpa IS NULL THEN 'incomplete'
            WHEN list_count(codes[7:9]) < 3 THEN 'unknown_level' END AS fault
    FROM (
        SELECT *, {number('fields[4]', 'DOUBLE')} AS grade,
            [list_position(['weak', 'average', 'strong'], lower(trim(field, ' '))) FOR field IN fields] AS codes
        FROM {parse_csv_lines('student_csv', ',')} WHERE is_record
    )
)"""

CLEAN_STUDENTS = (
    f"SELECT DISTINCT {_STUDENT_COLUMNS} FROM {_RECORDS} WHERE fault IS NULL"
)

STUDENT_CLEANING_REPORT = f"""
SELECT file_name, coalesce(fault, if(copy_no = 1, 'kept', 'repeated')) AS outcome, count(*) AS record_count
FROM (SELECT *, row_number() OVER (PARTITION BY {_STUDENT_COLUMNS} ORDER BY file_name, line_no) AS copy_no FROM {_RECORDS})
GROUP BY ALL
"""

STUDENT_SKILL_LEVELS = f"""
SELECT interested_domain, skill, level, count(*) AS student_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY interested_domain, skill) AS share_pct, avg(gpa) AS mean_gpa
FROM (
    SELECT *, unnest(['Python', 'SQL', 'Java']) AS skill, unnest([python_level, sql_level, java_level]) AS level
    FROM ({CLEAN_STUDENTS})
)
GROUP BY interested_domain, skill, level
"""
