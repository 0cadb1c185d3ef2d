"""Reference SQL (DuckDB dialect) stating what each job returns.

Each constant is a complete query over the stored tables registered as views
under their own names (case_feed, feed_batches, case_records). The test suite
runs them with DuckDB and compares the results with the Spark jobs; they are a
second, independent statement of the rules, not part of the Spark execution.
"""

from __future__ import annotations

from casewatch.functions.numbers import NUMBER_PATTERN
from casewatch.functions.text import WHITESPACE
from casewatch.schema import RAW_COLUMNS

_WS = WHITESPACE.replace("'", "''")
_NUMBER = NUMBER_PATTERN.strip("^$")


def _strip(x: str) -> str:
    return f"trim({x}, '{_WS}')"


def _nt(x: str) -> str:
    return f"CASE WHEN {x} IN ('', 'nan', 'None') THEN NULL ELSE {x} END"


def _pct(a: str, b: str) -> str:
    """Exact 100*a/b rounded half away from zero to 2 places; null when b is 0."""
    return (
        f"(sign({a}) * sign({b}) * ((20000 * abs({a}) + abs({b})) // nullif(2 * abs({b}), 0)) / 100.0)"
    )


# Every feed line cleaned by the load's rules, with batch_id, completeness and contract breaches.
_CHECKED_FEED = f"""
stripped AS (
  SELECT batch_id, edad AS raw_age, {", ".join(f"{c} AS r_{c}" for c in RAW_COLUMNS)},
    {_strip('departamento')} AS department, {_strip('provincia')} AS province,
    {_strip('distrito')} AS district, {_strip('localidad')} AS locality,
    {_strip('enfermedad')} AS disease, {_strip('ano')} AS year_t, {_strip('semana')} AS week_t,
    {_strip('diagnostic')} AS diagnosis_code, {_strip('diresa')} AS diresa_code,
    {_strip('ubigeo')} AS ubigeo, {_strip('localcod')} AS locality_code,
    {_strip('edad')} AS age_t, {_strip('tipo_edad')} AS age_unit, {_strip('sexo')} AS sex
  FROM case_feed
),
parsed AS (
  SELECT batch_id, raw_age, {", ".join(f"r_{c}" for c in RAW_COLUMNS)},
    upper({_nt('department')}) AS department, upper({_nt('province')}) AS province,
    upper({_nt('district')}) AS district, {_nt('locality')} AS locality,
    upper({_nt('disease')}) AS disease,
    CASE WHEN regexp_full_match(year_t, '{_NUMBER}') THEN TRY_CAST(year_t AS DOUBLE) END AS year_d,
    CASE WHEN regexp_full_match(week_t, '{_NUMBER}') THEN TRY_CAST(week_t AS DOUBLE) END AS week_d,
    CASE WHEN regexp_full_match(age_t, '{_NUMBER}') THEN TRY_CAST(age_t AS DOUBLE) END AS age_d,
    CASE WHEN regexp_full_match(age_t, '{_NUMBER}') THEN TRY_CAST(age_t AS DECIMAL(10,2)) END AS age_dec,
    {_nt('diagnosis_code')} AS diagnosis_code, {_nt('diresa_code')} AS diresa_code,
    {_nt('ubigeo')} AS ubigeo, {_nt('locality_code')} AS locality_code,
    upper({_nt('age_unit')}) AS age_unit, upper({_nt('sex')}) AS sex
  FROM stripped
),
typed AS (
  SELECT *,
    CASE WHEN isfinite(year_d) AND year_d = floor(year_d) AND year_d BETWEEN -2147483648 AND 2147483647
         THEN CAST(year_d AS INTEGER) END AS year,
    CASE WHEN isfinite(week_d) AND week_d = floor(week_d) AND week_d BETWEEN -2147483648 AND 2147483647
         THEN CAST(week_d AS INTEGER) END AS epidemiological_week,
    CASE WHEN isfinite(age_d) THEN age_d END AS age_number
  FROM parsed
),
derived AS (
  SELECT *,
    CASE WHEN age_number IS NOT NULL THEN age_dec END AS age_value,
    CASE age_unit WHEN 'A' THEN age_number WHEN 'M' THEN round(age_number / 12, 2)
                  WHEN 'D' THEN round(age_number / 365, 2) END AS age_years,
    CASE disease WHEN 'DENGUE SIN SIGNOS DE ALARMA' THEN 'mild' WHEN 'DENGUE CON SIGNOS DE ALARMA' THEN 'alert'
                 WHEN 'DENGUE GRAVE' THEN 'severe' ELSE 'other' END AS severity_level,
    1 AS case_count
  FROM typed
),
cleaned AS (
  SELECT *,
    CASE WHEN age_years < 5 THEN '0-4' WHEN age_years < 18 THEN '5-17' WHEN age_years < 30 THEN '18-29'
         WHEN age_years < 45 THEN '30-44' WHEN age_years < 60 THEN '45-59' WHEN age_years >= 60 THEN '60+' END
      AS age_group,
    (department IS NOT NULL AND disease IS NOT NULL AND year IS NOT NULL AND epidemiological_week IS NOT NULL)
      AS is_complete
  FROM derived
),
breaches AS (
  SELECT batch_id, column_name, rule FROM (
    SELECT batch_id, is_complete, unnest([
      CASE WHEN length(department) > 120 THEN {{'column_name': 'department', 'rule': 'too_long'}} END,
      CASE WHEN length(province) > 120 THEN {{'column_name': 'province', 'rule': 'too_long'}} END,
      CASE WHEN length(district) > 120 THEN {{'column_name': 'district', 'rule': 'too_long'}} END,
      CASE WHEN length(locality) > 200 THEN {{'column_name': 'locality', 'rule': 'too_long'}} END,
      CASE WHEN length(disease) > 120 THEN {{'column_name': 'disease', 'rule': 'too_long'}} END,
      CASE WHEN length(diagnosis_code) > 20 THEN {{'column_name': 'diagnosis_code', 'rule': 'too_long'}} END,
      CASE WHEN length(diresa_code) > 20 THEN {{'column_name': 'diresa_code', 'rule': 'too_long'}} END,
      CASE WHEN length(ubigeo) > 20 THEN {{'column_name': 'ubigeo', 'rule': 'too_long'}} END,
      CASE WHEN length(locality_code) > 50 THEN {{'column_name': 'locality_code', 'rule': 'too_long'}} END,
      CASE WHEN length(age_unit) > 10 THEN {{'column_name': 'age_unit', 'rule': 'too_long'}} END,
      CASE WHEN length(age_group) > 20 THEN {{'column_name': 'age_group', 'rule': 'too_long'}} END,
      CASE WHEN length(sex) > 5 THEN {{'column_name': 'sex', 'rule': 'too_long'}} END,
      CASE WHEN abs(age_number) >= 100000000 THEN {{'column_name': 'age_value', 'rule': 'out_of_range'}} END
    ], recursive := true)
    FROM cleaned
  ) WHERE is_complete AND column_name IS NOT NULL
),
headers AS (
  SELECT batch_id, file_name, declared_rows,
    list_transform(string_split(header_line, ';'), lambda n:
      CASE trim(lower(replace(n, chr(65279), '')), '{_WS}')
        WHEN 'departamento' THEN 'department' WHEN 'provincia' THEN 'province' WHEN 'distrito' THEN 'district'
        WHEN 'localidad' THEN 'locality' WHEN 'enfermedad' THEN 'disease' WHEN 'ano' THEN 'year'
        WHEN 'semana' THEN 'epidemiological_week' WHEN 'diagnostic' THEN 'diagnosis_code'
        WHEN 'diresa' THEN 'diresa_code' WHEN 'localcod' THEN 'locality_code' WHEN 'edad' THEN 'age_value'
        WHEN 'tipo_edad' THEN 'age_unit' WHEN 'sexo' THEN 'sex'
        ELSE trim(lower(replace(n, chr(65279), '')), '{_WS}') END) AS names
  FROM feed_batches
),
header_check AS (
  SELECT batch_id, file_name, declared_rows,
    list_sort(list_filter(['department', 'province', 'district', 'locality', 'disease', 'year',
      'epidemiological_week', 'diagnosis_code', 'diresa_code', 'ubigeo', 'locality_code', 'age_value',
      'age_unit', 'sex'], lambda r: NOT list_contains(names, r))) AS missing_columns,
    list_sort(list_distinct(list_filter(names, lambda n: NOT list_contains(['department', 'province', 'district',
      'locality', 'disease', 'year', 'epidemiological_week', 'diagnosis_code', 'diresa_code', 'ubigeo',
      'locality_code', 'age_value', 'age_unit', 'sex'], n)))) AS extra_columns
  FROM headers
),
status AS (
  SELECT b.batch_id,
    CASE WHEN h.batch_id IS NULL OR len(h.missing_columns) > 0 THEN 'invalid_header'
         WHEN b.batch_id IN (SELECT batch_id FROM breaches) THEN 'contract_violation' END AS reason
  FROM (SELECT DISTINCT batch_id FROM case_feed UNION SELECT batch_id FROM feed_batches) b
  LEFT JOIN header_check h ON h.batch_id = b.batch_id
),
accepted AS (
  SELECT c.* FROM cleaned c JOIN status s ON s.batch_id = c.batch_id
  WHERE s.reason IS NULL AND c.is_complete
)"""

_CASE_COLUMNS = (
    "department, province, district, locality, disease, year, epidemiological_week, diagnosis_code, "
    "diresa_code, ubigeo, locality_code, age_value, age_unit, age_years, age_group, sex, severity_level, case_count"
)

INGESTED_CASES = f"WITH {_CHECKED_FEED} SELECT {_CASE_COLUMNS} FROM accepted"

HEADER_REPORT = f"""WITH {_CHECKED_FEED}
SELECT batch_id, file_name, missing_columns, extra_columns, len(missing_columns) = 0 AS header_ok
FROM header_check"""

CONTRACT_VIOLATIONS = f"""WITH {_CHECKED_FEED}
SELECT batch_id, column_name, rule, count(*)::BIGINT AS violations
FROM breaches WHERE batch_id IN (SELECT batch_id FROM header_check WHERE len(missing_columns) = 0)
GROUP BY ALL"""

QUARANTINED_LINES = f"""WITH {_CHECKED_FEED}
SELECT {", ".join(f"r_{c} AS {c}" for c in RAW_COLUMNS)}, c.batch_id,
  coalesce(s.reason, CASE WHEN department IS NULL THEN 'department' WHEN disease IS NULL THEN 'disease'
    WHEN year IS NULL THEN 'year' WHEN epidemiological_week IS NULL THEN 'epidemiological_week' END) AS reason
FROM cleaned c JOIN status s ON s.batch_id = c.batch_id
WHERE s.reason IS NOT NULL OR NOT c.is_complete"""

LOAD_COMPLETENESS = f"""WITH {_CHECKED_FEED},
t AS (SELECT (SELECT count(*) FROM case_feed)::BIGINT AS source_rows, (SELECT count(*) FROM accepted)::BIGINT AS loaded_rows)
SELECT source_rows, loaded_rows, source_rows - loaded_rows AS dropped_rows,
  {_pct('loaded_rows', 'source_rows')} AS loaded_pct FROM t"""

BATCH_RECONCILIATION = f"""WITH {_CHECKED_FEED},
r AS (SELECT batch_id, count(*) AS n FROM case_feed GROUP BY ALL),
l AS (SELECT batch_id, count(*) AS n FROM accepted GROUP BY ALL)
SELECT b.batch_id, b.file_name, b.declared_rows, coalesce(r.n, 0)::BIGINT AS read_rows,
  coalesce(l.n, 0)::BIGINT AS loaded_rows, (coalesce(r.n, 0) - coalesce(l.n, 0))::BIGINT AS dropped_rows,
  CASE WHEN b.declared_rows IS NOT NULL THEN b.declared_rows = coalesce(r.n, 0) END AS matches_declared
FROM feed_batches b LEFT JOIN r USING (batch_id) LEFT JOIN l USING (batch_id)"""

AGE_PARSE_FAILURES = f"""WITH {_CHECKED_FEED},
reasons AS (
  SELECT CASE WHEN raw_age IS NULL OR {_strip('raw_age')} = '' THEN 'missing_value'
              WHEN age_value IS NULL THEN 'unparseable_value'
              WHEN age_unit IS NULL THEN 'missing_unit'
              WHEN age_unit NOT IN ('A', 'M', 'D') THEN 'unknown_unit' END AS reason
  FROM accepted
)
SELECT k.reason, (SELECT count(*) FROM reasons r WHERE r.reason = k.reason)::BIGINT AS rows
FROM (VALUES ('missing_value'), ('unparseable_value'), ('missing_unit'), ('unknown_unit')) k(reason)"""

UNMAPPED_DISEASES = f"""WITH {_CHECKED_FEED}
SELECT disease, count(*)::BIGINT AS cases FROM accepted WHERE severity_level = 'other' GROUP BY ALL"""

DEPARTMENT_SPELLINGS = f"""
SELECT department, count(DISTINCT departamento)::BIGINT AS raw_spellings, count(*)::BIGINT AS lines
FROM (SELECT departamento, upper({_nt(_strip('departamento'))}) AS department FROM case_feed)
WHERE department IS NOT NULL GROUP BY ALL"""

# Marts over the case table.

_WEEKLY_MEASURES = """
  sum(case_count)::BIGINT AS total_cases,
  sum(CASE WHEN severity_level = 'mild' THEN case_count ELSE 0 END)::BIGINT AS mild_cases,
  sum(CASE WHEN severity_level = 'alert' THEN case_count ELSE 0 END)::BIGINT AS alert_cases,
  sum(CASE WHEN severity_level = 'severe' THEN case_count ELSE 0 END)::BIGINT AS severe_cases,
  avg(age_years) AS avg_age_years,
  sum(CASE WHEN sex = 'M' THEN case_count ELSE 0 END)::BIGINT AS male_cases,
  sum(CASE WHEN sex = 'F' THEN case_count ELSE 0 END)::BIGINT AS female_cases"""

_WEEKLY = f"""weekly AS (
  SELECT department, year, epidemiological_week, {_WEEKLY_MEASURES}
  FROM case_records GROUP BY department, year, epidemiological_week
)"""

_YEARLY = f"""{_WEEKLY},
yearly AS (
  SELECT department, year, sum(total_cases)::BIGINT AS total_cases, sum(mild_cases)::BIGINT AS mild_cases,
    sum(alert_cases)::BIGINT AS alert_cases, sum(severe_cases)::BIGINT AS severe_cases,
    avg(avg_age_years) AS avg_age_years, sum(male_cases)::BIGINT AS male_cases,
    sum(female_cases)::BIGINT AS female_cases
  FROM weekly GROUP BY department, year
)"""

_NATIONAL = f"""{_WEEKLY},
national AS (
  SELECT year, epidemiological_week, sum(total_cases)::BIGINT AS total_cases,
    sum(mild_cases)::BIGINT AS mild_cases, sum(alert_cases)::BIGINT AS alert_cases,
    sum(severe_cases)::BIGINT AS severe_cases
  FROM weekly GROUP BY year, epidemiological_week
)"""

DEPARTMENT_WEEKLY = f"WITH {_WEEKLY} SELECT * FROM weekly"
DEPARTMENT_YEARLY = f"WITH {_YEARLY} SELECT * FROM yearly"
NATIONAL_WEEKLY = f"WITH {_NATIONAL} SELECT * FROM national"

PROVINCE_WEEKLY = f"""SELECT department, province, year, epidemiological_week, {_WEEKLY_MEASURES}
FROM case_records GROUP BY department, province, year, epidemiological_week"""

DISTRICT_YEARLY = """SELECT department, ubigeo, year, sum(case_count)::BIGINT AS total_cases,
  sum(CASE WHEN severity_level = 'severe' THEN case_count ELSE 0 END)::BIGINT AS severe_cases,
  avg(age_years) AS avg_age_years
FROM case_records GROUP BY department, ubigeo, year"""

DEPARTMENT_AGE_BAND_YEARLY = """SELECT department, year, age_group, sum(case_count)::BIGINT AS cases,
  sum(CASE WHEN severity_level = 'severe' THEN case_count ELSE 0 END)::BIGINT AS severe_cases
FROM case_records GROUP BY department, year, age_group"""

NATIONAL_YEARLY_SEVERITY = f"""WITH t AS (
  SELECT year, sum(case_count)::BIGINT AS total_cases,
    sum(CASE WHEN severity_level = 'alert' THEN case_count ELSE 0 END)::BIGINT AS alert_cases,
    sum(CASE WHEN severity_level = 'severe' THEN case_count ELSE 0 END)::BIGINT AS severe_cases
  FROM case_records GROUP BY year)
SELECT *, {_pct('alert_cases', 'total_cases')} AS alert_share_pct,
  {_pct('severe_cases', 'total_cases')} AS severe_share_pct FROM t"""

SEX_SPLIT_YEARLY = f"""WITH {_YEARLY}
SELECT department, year, male_cases, female_cases, total_cases - male_cases - female_cases AS unknown_sex_cases,
  {_pct('female_cases', 'male_cases + female_cases')} AS female_share_pct FROM yearly"""

DEPARTMENT_TOTALS = "SELECT department, sum(case_count)::BIGINT AS total_cases FROM case_records GROUP BY department"

LATEST_YEAR = "SELECT max(year)::INTEGER AS latest_year FROM case_records"

YEAR_SLICE = f"""WITH {_WEEKLY}
SELECT department, epidemiological_week, total_cases FROM weekly
WHERE year = (SELECT max(year) FROM case_records)"""

LATEST_YEAR_ROWS = f"WITH {_YEARLY} SELECT * FROM yearly WHERE year = (SELECT max(year) FROM case_records)"

TOP_DEPARTMENTS = f"{DEPARTMENT_TOTALS} ORDER BY total_cases DESC, department LIMIT 10"

BURDEN_RANKING = f"""WITH t AS (
  SELECT department, sum(case_count)::BIGINT AS total_cases,
    sum(CASE WHEN severity_level = 'severe' THEN case_count ELSE 0 END)::BIGINT AS severe_cases
  FROM case_records GROUP BY department ORDER BY total_cases DESC, department LIMIT 10)
SELECT *, {_pct('severe_cases', 'total_cases')} AS severe_share_pct FROM t"""

LATEST_YEAR_RANKING = f"""WITH {_YEARLY}
SELECT department, year, total_cases, severe_cases, alert_cases, mild_cases FROM yearly
WHERE year = (SELECT max(year) FROM case_records) ORDER BY total_cases DESC, department LIMIT 10"""

SEX_DISTRIBUTION = f"""WITH {_YEARLY},
top AS (SELECT * FROM yearly WHERE year = (SELECT max(year) FROM case_records)
        ORDER BY total_cases DESC, department LIMIT 10)
SELECT department, male_cases, female_cases, {_pct('female_cases', 'male_cases + female_cases')} AS female_share_pct
FROM top"""

LATEST_YEAR_TOP5 = """SELECT department, sum(case_count)::BIGINT AS total_cases FROM case_records
WHERE year = (SELECT max(year) FROM case_records) GROUP BY department
ORDER BY total_cases DESC, department LIMIT 5"""

LATEST_YEAR_TREND = f"""WITH {_WEEKLY}
SELECT department, epidemiological_week, total_cases FROM weekly
WHERE year = (SELECT max(year) FROM case_records)
  AND department IN (SELECT department FROM ({LATEST_YEAR_TOP5}))"""

PEAK_WEEKS = f"""WITH {_WEEKLY}
SELECT department, year, epidemiological_week, total_cases FROM weekly
QUALIFY row_number() OVER (PARTITION BY department
  ORDER BY total_cases DESC, year DESC, epidemiological_week DESC) = 1"""

PEAK_WEEK_PER_YEAR = f"""WITH {_WEEKLY}
SELECT department, year, epidemiological_week, total_cases FROM weekly
QUALIFY row_number() OVER (PARTITION BY department, year
  ORDER BY total_cases DESC, epidemiological_week DESC) = 1"""

NATIONAL_PEAK_WEEKS = f"""WITH {_NATIONAL}
SELECT year, epidemiological_week, total_cases, severe_cases FROM national
QUALIFY row_number() OVER (PARTITION BY year ORDER BY total_cases DESC, epidemiological_week DESC) = 1"""

TOP_DEPARTMENTS_PER_YEAR = f"""WITH {_YEARLY}
SELECT year, rank::INTEGER AS rank, department, total_cases FROM (
  SELECT year, department, total_cases,
    row_number() OVER (PARTITION BY year ORDER BY total_cases DESC, department) AS rank FROM yearly)
WHERE rank <= 10"""

TOP_LOCALITIES = """SELECT department, rank::INTEGER AS rank, locality_code, cases FROM (
  SELECT department, locality_code, cases,
    row_number() OVER (PARTITION BY department ORDER BY cases DESC, locality_code) AS rank
  FROM (SELECT department, locality_code, sum(case_count)::BIGINT AS cases FROM case_records
        WHERE locality_code IS NOT NULL GROUP BY ALL))
WHERE rank <= 10"""

YEARLY_CHANGE = f"""WITH {_YEARLY}
SELECT y.department, y.year, y.total_cases, p.total_cases AS prev_year_cases,
  {_pct('(y.total_cases - p.total_cases)', 'p.total_cases')} AS change_pct
FROM yearly y LEFT JOIN yearly p ON p.department = y.department AND p.year = y.year - 1"""

CUMULATIVE_WEEKLY = f"""WITH {_WEEKLY}
SELECT department, year, epidemiological_week, total_cases,
  sum(total_cases) OVER (PARTITION BY department, year ORDER BY epidemiological_week)::BIGINT AS cumulative_cases
FROM weekly"""

NATIONAL_SHARE_WEEKLY = f"""WITH {_NATIONAL}
SELECT w.department, w.year, w.epidemiological_week, w.total_cases, n.total_cases AS national_cases,
  {_pct('w.total_cases', 'n.total_cases')} AS share_pct
FROM weekly w JOIN national n USING (year, epidemiological_week)"""

DEPARTMENT_WEEK_COVERAGE = """SELECT department, year, count(DISTINCT epidemiological_week)::BIGINT AS weeks_with_cases,
  min(epidemiological_week) AS first_week, max(epidemiological_week) AS last_week
FROM case_records GROUP BY department, year"""

WEEK_GAPS = """WITH obs AS (
  SELECT DISTINCT year::BIGINT * 52 + epidemiological_week - 1 AS idx FROM case_records
  WHERE epidemiological_week BETWEEN 1 AND 52),
cal AS (SELECT unnest(range((SELECT min(idx) FROM obs), (SELECT max(idx) FROM obs) + 1)) AS idx)
SELECT (idx // 52)::INTEGER AS year, (idx % 52 + 1)::INTEGER AS epidemiological_week
FROM cal WHERE idx NOT IN (SELECT idx FROM obs)"""

WEEK_GAPS_BY_DEPARTMENT = """WITH obs AS (
  SELECT DISTINCT department, year::BIGINT * 52 + epidemiological_week - 1 AS idx FROM case_records
  WHERE epidemiological_week BETWEEN 1 AND 52),
spans AS (SELECT department, min(idx) AS lo, max(idx) AS hi FROM obs GROUP BY department),
cal AS (SELECT department, unnest(range(lo, hi + 1)) AS idx FROM spans)
SELECT department, (idx // 52)::INTEGER AS year, (idx % 52 + 1)::INTEGER AS epidemiological_week
FROM cal ANTI JOIN obs USING (department, idx)"""

SEVERITY_TOTALS = """SELECT
  sum(CASE WHEN severity_level = 'mild' THEN case_count ELSE 0 END)::BIGINT AS mild_cases,
  sum(CASE WHEN severity_level = 'alert' THEN case_count ELSE 0 END)::BIGINT AS alert_cases,
  sum(CASE WHEN severity_level = 'severe' THEN case_count ELSE 0 END)::BIGINT AS severe_cases
FROM case_records"""

SEVERITY_MIX = f"""WITH t AS ({SEVERITY_TOTALS})
SELECT 'mild' AS severity, mild_cases AS cases FROM t
UNION ALL SELECT 'alert', alert_cases FROM t
UNION ALL SELECT 'severe', severe_cases FROM t"""

COVERAGE_SUMMARY = f"""WITH {_WEEKLY}
SELECT min(year)::INTEGER AS first_year, max(year)::INTEGER AS last_year,
  count(*)::BIGINT AS total_department_weeks, sum(total_cases)::BIGINT AS total_cases FROM weekly"""

LEADERS = f"""WITH top AS (SELECT * FROM ({TOP_DEPARTMENTS}) LIMIT 1),
latest AS (SELECT * FROM ({LATEST_YEAR_TOP5}) LIMIT 1),
dominant AS (SELECT severity, cases FROM ({SEVERITY_MIX}) WHERE cases IS NOT NULL
             ORDER BY cases DESC, severity LIMIT 1)
SELECT (SELECT department FROM top) AS top_department, (SELECT total_cases FROM top) AS top_department_cases,
  (SELECT department FROM latest) AS top_latest_department,
  (SELECT total_cases FROM latest) AS top_latest_department_cases,
  (SELECT severity FROM dominant) AS dominant_severity, (SELECT cases FROM dominant) AS dominant_severity_cases"""

EXECUTIVE_SUMMARY = f"""SELECT c.*, l.* FROM ({COVERAGE_SUMMARY}) c, ({LEADERS}) l"""

SEVERITY_SHARES = f"""SELECT severity_level, sum(case_count)::BIGINT AS cases,
  {_pct('sum(case_count)', '(SELECT sum(case_count) FROM case_records)')} AS share_pct
FROM case_records GROUP BY severity_level"""

SEVERITY_RECONCILIATION = """WITH t AS (
  SELECT coalesce(sum(case_count), 0)::BIGINT AS total_cases,
    coalesce(sum(CASE WHEN severity_level IN ('mild', 'alert', 'severe') THEN case_count ELSE 0 END), 0)::BIGINT
      AS classified_cases
  FROM case_records)
SELECT total_cases, classified_cases, total_cases - classified_cases AS other_cases,
  total_cases = classified_cases AS balanced FROM t"""

AGE_SEX_DISTRIBUTION = """SELECT age_group, sex, sum(case_count)::BIGINT AS cases FROM case_records GROUP BY ALL"""

RANGE_ANOMALIES = """SELECT 'week_out_of_range' AS rule, count(*)::BIGINT AS rows, coalesce(sum(case_count), 0)::BIGINT AS cases
FROM case_records WHERE epidemiological_week < 1 OR epidemiological_week > 53
UNION ALL
SELECT 'negative_age', count(*)::BIGINT, coalesce(sum(case_count), 0)::BIGINT FROM case_records WHERE age_value < 0"""

NULL_PROFILE = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_rows, "
    f"count(*)::BIGINT AS total_rows FROM case_records"
    for c in _CASE_COLUMNS.split(", ")
)

IDENTICAL_CASE_GROUPS = f"""SELECT {_CASE_COLUMNS}, count(*)::BIGINT AS copies FROM case_records
GROUP BY ALL HAVING count(*) > 1"""

DERIVED_FIELD_MISMATCHES = """WITH e AS (
  SELECT *,
    CASE age_unit WHEN 'A' THEN age_value::DOUBLE WHEN 'M' THEN round(age_value::DOUBLE / 12, 2)
                  WHEN 'D' THEN round(age_value::DOUBLE / 365, 2) END AS exp_years,
    CASE WHEN age_years < 5 THEN '0-4' WHEN age_years < 18 THEN '5-17' WHEN age_years < 30 THEN '18-29'
         WHEN age_years < 45 THEN '30-44' WHEN age_years < 60 THEN '45-59' WHEN age_years >= 60 THEN '60+' END
      AS exp_group,
    CASE disease WHEN 'DENGUE SIN SIGNOS DE ALARMA' THEN 'mild' WHEN 'DENGUE CON SIGNOS DE ALARMA' THEN 'alert'
                 WHEN 'DENGUE GRAVE' THEN 'severe' ELSE 'other' END AS exp_level
  FROM case_records)
SELECT 'age_years' AS rule, count(*) FILTER (WHERE (exp_years IS NULL) <> (age_years IS NULL)
  OR abs(exp_years - age_years) > 0.01)::BIGINT AS rows FROM e
UNION ALL SELECT 'age_group', count(*) FILTER (WHERE exp_group IS DISTINCT FROM age_group)::BIGINT FROM e
UNION ALL SELECT 'severity_level', count(*) FILTER (WHERE exp_level IS DISTINCT FROM severity_level)::BIGINT FROM e"""

MART_TOTALS_CHECK = f"""WITH {_NATIONAL},
yearly AS (SELECT department, year, sum(total_cases) AS total_cases FROM weekly GROUP BY ALL),
t AS (SELECT (SELECT sum(case_count) FROM case_records)::BIGINT AS fact_cases,
  (SELECT sum(total_cases) FROM weekly)::BIGINT AS weekly_cases,
  (SELECT sum(total_cases) FROM yearly)::BIGINT AS yearly_cases,
  (SELECT sum(total_cases) FROM national)::BIGINT AS national_cases)
SELECT *, fact_cases IS NOT DISTINCT FROM weekly_cases AND fact_cases IS NOT DISTINCT FROM yearly_cases
  AND fact_cases IS NOT DISTINCT FROM national_cases AS consistent FROM t"""

DIAGNOSIS_SEVERITY_CROSSTAB = """SELECT diagnosis_code, severity_level, sum(case_count)::BIGINT AS cases
FROM case_records GROUP BY ALL"""

SEVERE_SHARE_BY_AGE_BAND = f"""WITH t AS (
  SELECT age_group, sum(case_count)::BIGINT AS total_cases,
    sum(CASE WHEN severity_level = 'severe' THEN case_count ELSE 0 END)::BIGINT AS severe_cases
  FROM case_records GROUP BY age_group)
SELECT *, {_pct('severe_cases', 'total_cases')} AS severe_share_pct FROM t"""

CASE_TABLE = f"SELECT {_CASE_COLUMNS} FROM case_records"

PUBLISHED_VIEW_COUNTS = f"""WITH {_NATIONAL},
yearly AS (SELECT department, year FROM weekly GROUP BY ALL)
SELECT 'department_weekly_cases' AS view_name, (SELECT count(*) FROM weekly)::BIGINT AS row_count
UNION ALL SELECT 'department_yearly_cases', (SELECT count(*) FROM yearly)::BIGINT
UNION ALL SELECT 'national_weekly_cases', (SELECT count(*) FROM national)::BIGINT"""

# The executive summary over the cases a load keeps from the feed.
INGESTED_SUMMARY = f"""WITH {_CHECKED_FEED},
case_records AS (SELECT {_CASE_COLUMNS} FROM accepted)
{EXECUTIVE_SUMMARY}"""

REDELIVERY_REPORT = f"""WITH resent AS (
  SELECT file_name, count(*)::BIGINT AS deliveries, min(received_at)::TIMESTAMP AS first_received_at,
    max(received_at)::TIMESTAMP AS last_received_at
  FROM feed_batches GROUP BY file_name HAVING count(*) >= 2),
per_delivery AS (
  SELECT b.file_name, {", ".join(f"f.{c}" for c in RAW_COLUMNS)}, f.batch_id, count(*) AS n
  FROM case_feed f JOIN feed_batches b USING (batch_id)
  WHERE b.file_name IN (SELECT file_name FROM resent) GROUP BY ALL),
per_line AS (
  SELECT file_name, {", ".join(RAW_COLUMNS)}, count(*) AS holding, min(n) AS min_n, max(n) AS max_n
  FROM per_delivery GROUP BY ALL)
SELECT r.file_name, r.deliveries, r.first_received_at, r.last_received_at,
  coalesce(bool_and(p.holding = r.deliveries AND p.min_n = p.max_n), true) AS same_lines
FROM resent r LEFT JOIN per_line p USING (file_name)
GROUP BY r.file_name, r.deliveries, r.first_received_at, r.last_received_at"""

MERGED_DELIVERIES = f"""WITH {_CHECKED_FEED},
latest AS (
  SELECT batch_id, file_name FROM feed_batches
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC, batch_id DESC) = 1)
SELECT l.file_name, {", ".join(f"a.{c}" for c in _CASE_COLUMNS.split(", "))}
FROM accepted a JOIN latest l USING (batch_id)"""

EPIDEMIC_ALERTS = f"""WITH {_WEEKLY},
firsts AS (SELECT department, min(year) AS first_year FROM weekly GROUP BY department),
sums AS (
  SELECT w.department, w.year, w.epidemiological_week, w.total_cases,
    coalesce(sum(h.total_cases), 0)::DOUBLE AS s,
    coalesce(sum(h.total_cases * h.total_cases), 0)::DOUBLE AS ss
  FROM weekly w LEFT JOIN weekly h ON h.department = w.department
    AND h.epidemiological_week = CASE w.epidemiological_week WHEN 53 THEN 52 ELSE w.epidemiological_week END
    AND h.year BETWEEN w.year - 5 AND w.year - 1
  GROUP BY ALL),
stats AS (
  SELECT s.*, CASE WHEN s.epidemiological_week BETWEEN 1 AND 53 THEN least(5, s.year - f.first_year) ELSE 0 END::INTEGER AS n
  FROM sums s JOIN firsts f USING (department))
SELECT department, year, epidemiological_week, total_cases, n AS history_years,
  CASE WHEN n > 0 THEN round(s / n, 4) END AS channel_mean,
  CASE WHEN n > 1 THEN round(s / n + 2 * sqrt(greatest((ss - n * (s / n) * (s / n)) / (n - 1), 0)), 4) END
    AS threshold,
  n >= 3 AND total_cases >= 5 AND total_cases > CASE WHEN n > 1 THEN round(s / n + 2 * sqrt(greatest((ss - n * (s / n) * (s / n)) / (n - 1), 0)), 4) END
    AS alert
FROM stats"""

DISTRICT_WEEK_ALERTS = """WITH weekly AS (
  SELECT department, ubigeo, year, epidemiological_week, sum(case_count)::BIGINT AS total_cases
  FROM case_records GROUP BY ALL),
firsts AS (SELECT department, ubigeo, min(year) AS first_year FROM weekly GROUP BY ALL),
sums AS (
  SELECT w.department, w.ubigeo, w.year, w.epidemiological_week, w.total_cases,
    coalesce(sum(h.total_cases), 0)::DOUBLE AS s,
    coalesce(sum(h.total_cases * h.total_cases), 0)::DOUBLE AS ss
  FROM weekly w LEFT JOIN weekly h ON h.department IS NOT DISTINCT FROM w.department
    AND h.ubigeo IS NOT DISTINCT FROM w.ubigeo
    AND h.epidemiological_week = CASE w.epidemiological_week WHEN 53 THEN 52 ELSE w.epidemiological_week END
    AND h.year BETWEEN w.year - 5 AND w.year - 1
  GROUP BY ALL),
stats AS (
  SELECT s.*, CASE WHEN s.epidemiological_week BETWEEN 1 AND 53 THEN least(5, s.year - f.first_year) ELSE 0 END::INTEGER AS n
  FROM sums s JOIN firsts f
    ON f.department IS NOT DISTINCT FROM s.department AND f.ubigeo IS NOT DISTINCT FROM s.ubigeo)
SELECT department, ubigeo, year, epidemiological_week, total_cases, n AS history_years,
  CASE WHEN n > 0 THEN round(s / n, 4) END AS channel_mean,
  CASE WHEN n > 1 THEN round(s / n + 2 * sqrt(greatest((ss - n * (s / n) * (s / n)) / (n - 1), 0)), 4) END
    AS threshold,
  n >= 3 AND total_cases >= 5 AND total_cases > CASE WHEN n > 1 THEN round(s / n + 2 * sqrt(greatest((ss - n * (s / n) * (s / n)) / (n - 1), 0)), 4) END
    AS alert
FROM stats"""

LOAD_DIFF = f"""WITH {_CHECKED_FEED},
latest AS (
  SELECT batch_id FROM feed_batches
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC, batch_id DESC) = 1),
present AS (SELECT batch_id FROM feed_batches WHERE received_at < TIMESTAMP '2024-01-01'),
current AS (SELECT {_CASE_COLUMNS} FROM accepted WHERE batch_id IN (FROM present)),
new AS (SELECT {_CASE_COLUMNS} FROM accepted WHERE batch_id IN (FROM latest)),
removed AS (SELECT department, year, count(*) AS n FROM (FROM current EXCEPT ALL FROM new) GROUP BY ALL),
added AS (SELECT department, year, count(*) AS n FROM (FROM new EXCEPT ALL FROM current) GROUP BY ALL),
sides AS (
  SELECT department, year, sum(c) AS c, sum(n) AS n
  FROM (SELECT department, year, 1 AS c, 0 AS n FROM current UNION ALL SELECT department, year, 0, 1 FROM new) GROUP BY ALL)
SELECT s.department, s.year, s.c::BIGINT AS current_rows, s.n::BIGINT AS new_rows,
  (s.c - coalesce(r.n, 0))::BIGINT AS unchanged_rows, coalesce(r.n, 0) AS removed_rows, coalesce(a.n, 0) AS added_rows
FROM sides s LEFT JOIN removed r USING (department, year) LEFT JOIN added a USING (department, year)"""

BACKFILLED_CASES = f"""WITH {_CHECKED_FEED}
SELECT {_CASE_COLUMNS} FROM case_records WHERE year NOT IN (2023, 2024)
UNION ALL SELECT {_CASE_COLUMNS} FROM accepted WHERE year IN (2023, 2024)"""

_SEX = f"upper({_nt('sex')})"
REPLAYED_CASES = INGESTED_CASES.replace(
    f"{_SEX} AS sex", f"CASE {_SEX} WHEN 'FEMENINO' THEN 'F' WHEN 'MASCULINO' THEN 'M' ELSE {_SEX} END AS sex"
)

DISTRICT_DIRECTORY = f"""WITH {_CHECKED_FEED},
names AS (
  SELECT lpad(ubigeo, 6, '0') AS ubigeo, department, province, district, count(*) AS n,
    province IS NOT NULL AND district IS NOT NULL AS named
  FROM accepted WHERE regexp_full_match(ubigeo, '[0-9]{{5,6}}') GROUP BY ALL),
best AS (
  SELECT * FROM names WHERE named
  QUALIFY row_number() OVER (PARTITION BY ubigeo ORDER BY n DESC, department, province, district) = 1)
SELECT t.ubigeo, b.department, b.province, b.district, t.cases, t.name_variants
FROM (SELECT ubigeo, sum(n)::BIGINT AS cases, count(*) FILTER (named) AS name_variants FROM names GROUP BY ubigeo) t
LEFT JOIN best b USING (ubigeo)"""

_KEEPS_NAMES = " AND ".join(f"({c} IS NULL OR {c} = 'NA' OR {c} = k_{c})" for c in ("department", "province", "district"))
COMPLETED_CASES = f"""WITH directory AS MATERIALIZED ({DISTRICT_DIRECTORY}),
{_CHECKED_FEED.replace("FROM derived", "FROM placed").replace("cleaned AS (", f"""coded AS (
  SELECT d.* REPLACE (CASE WHEN regexp_full_match(d.ubigeo, '[0-9]{{5}}') THEN '0' || d.ubigeo ELSE d.ubigeo END AS ubigeo)
  FROM derived d),
placed AS (
  SELECT coded.* REPLACE ({", ".join(
      f"CASE WHEN {_KEEPS_NAMES} THEN k_{c} ELSE {c} END AS {c}" for c in ("department", "province", "district"))})
  FROM coded LEFT JOIN (
    SELECT ubigeo AS k_ubigeo, department AS k_department, province AS k_province, district AS k_district
    FROM directory WHERE district IS NOT NULL) ON ubigeo = k_ubigeo),
cleaned AS (""", 1)}
SELECT {_CASE_COLUMNS} FROM accepted"""

DASHBOARD_CUBE = """SELECT concat_ws(',', CASE WHEN grouping(department) = 0 THEN 'department' END,
    CASE WHEN grouping(year) = 0 THEN 'year' END, CASE WHEN grouping(age_group) = 0 THEN 'age_group' END,
    CASE WHEN grouping(sex) = 0 THEN 'sex' END, CASE WHEN grouping(severity_level) = 0 THEN 'severity_level' END),
  department, year, age_group, sex, severity_level, sum(case_count)::BIGINT AS cases,
  count(DISTINCT ubigeo) AS districts, count(DISTINCT locality_code) AS localities, avg(age_years) AS avg_age_years
FROM case_records GROUP BY CUBE (department, year, age_group, sex, severity_level)"""

COUNT_HISTORY = f"""WITH {_CHECKED_FEED},
moments AS (SELECT DISTINCT received_at AS moment FROM feed_batches),
spans AS (
  SELECT batch_id, received_at, lead(received_at) OVER (PARTITION BY file_name ORDER BY received_at, batch_id) AS replaced_at
  FROM feed_batches),
counts AS (
  SELECT department, year, epidemiological_week, received_at, replaced_at, count(*) AS n
  FROM accepted JOIN spans USING (batch_id) GROUP BY ALL),
weeks AS (SELECT department, year, epidemiological_week, min(received_at) AS first FROM counts
  WHERE replaced_at IS NULL OR replaced_at > received_at GROUP BY ALL),
totals AS (
  SELECT w.department, w.year, w.epidemiological_week, m.moment, coalesce(sum(c.n), 0)::BIGINT AS cases
  FROM weeks w JOIN moments m ON m.moment >= w.first
  LEFT JOIN counts c ON c.department = w.department AND c.year = w.year AND c.epidemiological_week = w.epidemiological_week
    AND c.received_at <= m.moment AND (c.replaced_at IS NULL OR c.replaced_at > m.moment)
  GROUP BY ALL),
changed AS (
  SELECT *, lag(cases) OVER (PARTITION BY department, year, epidemiological_week ORDER BY moment) AS before FROM totals)
SELECT department, year, epidemiological_week, moment AS known_from,
  lead(moment) OVER (PARTITION BY department, year, epidemiological_week ORDER BY moment) AS known_until, cases
FROM changed WHERE cases IS DISTINCT FROM before"""

_RELEASE_GROUPS = "year, age_group, sex, severity_level"
PUBLIC_RELEASE = f"""WITH a AS (
  SELECT *, sum(case_count) OVER (PARTITION BY department, province, district, {_RELEASE_GROUPS}) AS n FROM case_records),
b AS (SELECT * EXCLUDE n, sum(case_count) OVER (PARTITION BY department, province, {_RELEASE_GROUPS}) AS n FROM a WHERE n < 5),
c AS (SELECT * EXCLUDE n, sum(case_count) OVER (PARTITION BY department, {_RELEASE_GROUPS}) AS n FROM b WHERE n < 5),
d AS (SELECT * EXCLUDE n, sum(case_count) OVER (PARTITION BY {_RELEASE_GROUPS}) AS n FROM c WHERE n < 5)
SELECT DISTINCT 'district', department, province, district, {_RELEASE_GROUPS}, n::BIGINT FROM a WHERE n >= 5
UNION ALL SELECT DISTINCT 'province', department, province, NULL, {_RELEASE_GROUPS}, n::BIGINT FROM b WHERE n >= 5
UNION ALL SELECT DISTINCT 'department', department, NULL, NULL, {_RELEASE_GROUPS}, n::BIGINT FROM c WHERE n >= 5
UNION ALL SELECT DISTINCT 'country', NULL, NULL, NULL, {_RELEASE_GROUPS}, n::BIGINT FROM d WHERE n >= 5"""

# Four loads in turn; each is compared with every load that may be the published one (0: none yet).
GATED_PUBLISH = f"""WITH RECURSIVE {_CHECKED_FEED},
loads AS (SELECT k, make_date(2021 + k, 1, 1) AS received_before FROM (VALUES (1), (2), (3), (4)) v(k)),
parts AS (SELECT k, batch_id FROM loads JOIN feed_batches ON received_at < received_before),
lines AS (SELECT k, count(*) AS n FROM case_feed JOIN parts USING (batch_id) GROUP BY k),
loaded AS (SELECT k, year, epidemiological_week AS week, severity_level FROM accepted JOIN parts USING (batch_id)),
sizes AS (SELECT k, count(*) AS n, count(*) FILTER (severity_level = 'other') AS other FROM loaded GROUP BY k),
weeks AS (SELECT DISTINCT k, year::BIGINT * 52 + week - 1 AS idx FROM loaded WHERE week BETWEEN 1 AND 52),
calendar AS (SELECT k, unnest(range(min(idx), max(idx) + 1)) AS idx FROM weeks GROUP BY k),
gaps AS (SELECT k, idx FROM calendar ANTI JOIN weeks USING (k, idx)),
tests AS (
  SELECT l.k, p.k AS published, received_before, coalesce(s.n, 0) AS n,
    {_pct('coalesce(s.n, 0)', 'coalesce(i.n, 0)')} AS loaded_pct, {_pct('s.other', 's.n')} AS other_pct,
    CASE WHEN p.k = 0 THEN 0 ELSE (
      SELECT count(*) FROM gaps g WHERE g.k = l.k AND g.idx NOT IN (SELECT idx FROM gaps o WHERE o.k = p.k)) END AS new_gaps
  FROM loads l JOIN (SELECT 0 AS k UNION ALL SELECT k FROM loads) p ON p.k < l.k
  LEFT JOIN sizes s ON s.k = l.k LEFT JOIN lines i ON i.k = l.k),
judged AS (SELECT *, coalesce(n > 0 AND loaded_pct >= 90 AND other_pct <= 1 AND new_gaps = 0, false) AS passed FROM tests),
steps AS (
  SELECT 0 AS k, 0 AS published, 0::BIGINT AS published_rows
  UNION ALL
  SELECT j.k, CASE WHEN passed THEN j.k ELSE s.published END, CASE WHEN passed THEN j.n ELSE s.published_rows END
  FROM steps s JOIN judged j ON j.k = s.k + 1 AND j.published = s.published)
SELECT received_before, loaded_pct, other_pct, new_gaps::BIGINT AS new_gaps, passed, s.published_rows
FROM steps s JOIN steps e ON e.k = s.k - 1 JOIN judged j ON j.k = s.k AND j.published = e.published"""

# Every place and period is summed from its own weeks.
CASE_HOTSPOTS = """WITH calendar AS (
  SELECT year, week, start + (7 * week - 1)::INTEGER AS day, start + (7 * week - 1)::INTEGER < next + 6 AS in_year
  FROM (SELECT year, make_date(year, 1, 4) - dayofweek(make_date(year, 1, 4))::INTEGER AS start,
      make_date(year + 1, 1, 4) - dayofweek(make_date(year + 1, 1, 4))::INTEGER AS next
    FROM (SELECT DISTINCT year FROM case_records)) y, range(1, 54) w(week)),
dated AS (
  SELECT department, province, district, day, case_count AS n FROM case_records c
  JOIN calendar k ON k.year = c.year AND k.week = c.epidemiological_week AND in_year),
place_weeks AS (
  SELECT department, level, province, district, day, sum(n) AS n FROM (
    SELECT department, 0 AS level, '' AS province, '' AS district, day, n FROM dated
    UNION ALL SELECT department, 1, province, '', day, n FROM dated WHERE province IS NOT NULL
    UNION ALL SELECT department, 2, province, district, day, n FROM dated WHERE province IS NOT NULL AND district IS NOT NULL)
  GROUP BY ALL),
national AS (SELECT day, sum(n) AS n FROM dated GROUP BY day),
country AS (
  SELECT a.day AS first, b.day AS last, sum(m.n) AS t FROM national a
  JOIN national b ON b.day BETWEEN a.day AND a.day + 175 JOIN national m ON m.day BETWEEN a.day AND b.day GROUP BY ALL),
periods AS (
  SELECT a.department, a.level, a.province, a.district, a.day AS first, b.day AS last, sum(m.n) AS c
  FROM place_weeks a JOIN place_weeks b USING (department, level, province, district)
  JOIN place_weeks m USING (department, level, province, district)
  WHERE b.day BETWEEN a.day AND a.day + 175 AND m.day BETWEEN a.day AND b.day GROUP BY ALL),
expected AS (
  SELECT p.*, total::DOUBLE * t / (SELECT sum(n) FROM dated) AS e, (SELECT sum(n) FROM dated)::DOUBLE AS n
  FROM periods p JOIN country USING (first, last)
  JOIN (SELECT department, level, province, district, sum(n) AS total FROM place_weeks GROUP BY ALL)
    USING (department, level, province, district)),
scored AS (
  SELECT *, round(c * ln(c / e) + CASE WHEN n > c THEN (n - c) * ln((n - c) / (n - e)) ELSE 0 END, 6) AS score
  FROM expected WHERE c > e)
SELECT department, nullif(province, '') AS province, nullif(district, '') AS district,
  f.year::INTEGER AS first_year, f.week::INTEGER AS first_week, l.year::INTEGER AS last_year, l.week::INTEGER AS last_week,
  c::BIGINT AS cases, e AS expected_cases, score
FROM scored JOIN calendar f ON f.day = first AND f.in_year JOIN calendar l ON l.day = last AND l.in_year
QUALIFY row_number() OVER (PARTITION BY department ORDER BY score DESC, last - first, first, level, province, district) = 1"""
