"""DuckDB SQL that states independently what several jobs return.

The statements run over views named like the raw extracts (raw_claims_header,
raw_claims_line, raw_ip_claims, raw_members, raw_providers).  They are written
from the job descriptions, not from the Spark code, and the tests compare
each job with its statement.  Shared staging steps are SQL fragments below.
"""

from __future__ import annotations

NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def _date(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
            f"THEN try_strptime({c}, '%Y-%m-%d')::DATE "
            f"WHEN regexp_full_match({c}, '\\d{{2}}/\\d{{2}}/\\d{{4}}') "
            f"THEN try_strptime({c}, '%m/%d/%Y')::DATE "
            f"WHEN regexp_full_match({c}, '\\d{{2}}-[A-Za-z]{{3}}-\\d{{4}}') "
            f"THEN try_strptime({c}, '%d-%b-%Y')::DATE END")


def _int(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '{NUMBER}') "
            f"THEN TRY_CAST(round(TRY_CAST({c} AS DOUBLE)) AS BIGINT) END")


def _dbl(c: str) -> str:
    return (f"CASE WHEN {c} = 'NaN' THEN 'NaN'::DOUBLE "
            f"WHEN regexp_full_match({c}, '{NUMBER}') THEN TRY_CAST({c} AS DOUBLE) END")


def _bool(c: str) -> str:
    return (f"CASE WHEN lower({c}) IN ('true','t','yes','y','on','1') THEN true "
            f"WHEN lower({c}) IN ('false','f','no','n','off','0') THEN false END")


def _money(c: str) -> str:
    return f"SUM(CASE WHEN NOT isnan({c}) THEN TRY_CAST({c} AS DECIMAL(20,2)) END)::DOUBLE"


def _ratio(a: str, b: str) -> str:
    return f"CASE WHEN ({b}) IS NULL OR ({b}) = 0 THEN NULL ELSE ({a})::DOUBLE / ({b}) END"


STAGE_CLAIMS_HEADER = f"""
SELECT claim_id, member_id, provider_id, {_date('claim_start_date')} AS claim_start_date,
       {_date('claim_end_date')} AS claim_end_date, place_of_service, bill_type, payer_type,
       insurance_name, plan_name, plan_id, load_id, loaded_at
FROM raw_claims_header"""

STAGE_CLAIMS_LINE = f"""
SELECT claim_id, {_int('line_num')} AS line_num, cpt, modifier_1, modifier_2, icd10,
       {_int('units')} AS units, {_dbl('charge_amount')} AS charge_amount,
       {_dbl('allowed_amount')} AS allowed_amount, {_dbl('paid_amount')} AS paid_amount,
       load_id, loaded_at
FROM raw_claims_line"""

STAGE_IP_CLAIMS = f"""
SELECT ip_claim_id, member_id, provider_id, {_date('admit_date')} AS admit_date,
       {_date('discharge_date')} AS discharge_date, {_int('length_of_stay')} AS length_of_stay,
       payer_type, insurance_name, plan_name, plan_id, drg_code, drg_description,
       {_dbl('charge_amount')} AS charge_amount, {_dbl('allowed_amount')} AS allowed_amount,
       {_dbl('paid_amount')} AS paid_amount, load_id, loaded_at
FROM raw_ip_claims"""

STAGE_MEMBERS = f"""
SELECT member_id, member_first_name, member_last_name, {_date('dob')} AS dob,
       upper(gender) AS gender, zip, payer_type, insurance_name, plan_name, plan_id,
       load_id, loaded_at
FROM raw_members"""

STAGE_PROVIDERS = f"""
SELECT provider_id, provider_first_name, provider_last_name, credential,
       {_bool('is_physician')} AS is_physician, specialty, provider_group,
       {_bool('is_active')} AS is_active, npi, load_id, loaded_at
FROM raw_providers"""

FACT_COLUMNS = """claim_id, line_num, member_id, provider_id, claim_start_date, claim_end_date,
       place_of_service, payer_type, insurance_name, plan_name, plan_id, cpt, modifier_1,
       modifier_2, icd10, units, charge_amount, allowed_amount, paid_amount,
       contractual_adjustment, member_or_other_responsibility"""

CLAIM_LINE_FACT_BUILD = f"""
WITH h AS (
  SELECT DISTINCT claim_id, member_id, provider_id, claim_start_date, claim_end_date,
         place_of_service, payer_type, insurance_name, plan_name, plan_id, load_id
  FROM ({STAGE_CLAIMS_HEADER})
  QUALIFY load_id = max(load_id) OVER (PARTITION BY claim_id)
), l AS (
  SELECT * FROM (
    SELECT DISTINCT claim_id, line_num, cpt, modifier_1, modifier_2, icd10, units,
           charge_amount, allowed_amount, paid_amount, load_id
    FROM ({STAGE_CLAIMS_LINE}))
  QUALIFY claim_id IS NULL OR line_num IS NULL
       OR load_id = max(load_id) OVER (PARTITION BY claim_id, line_num)
)
SELECT DISTINCT l.claim_id, l.line_num, h.member_id, h.provider_id, h.claim_start_date,
       h.claim_end_date, h.place_of_service, h.payer_type, h.insurance_name, h.plan_name,
       h.plan_id, l.cpt, l.modifier_1, l.modifier_2, l.icd10, l.units, l.charge_amount,
       l.allowed_amount, l.paid_amount, l.charge_amount - l.allowed_amount AS contractual_adjustment,
       l.allowed_amount - l.paid_amount AS member_or_other_responsibility
FROM l JOIN h ON l.claim_id = h.claim_id"""

IP_CLAIM_FACT_BUILD = f"""
SELECT DISTINCT ip_claim_id, member_id, provider_id, admit_date, discharge_date, length_of_stay,
       payer_type, insurance_name, plan_name, plan_id, drg_code, drg_description,
       charge_amount, allowed_amount, paid_amount
FROM (
  SELECT DISTINCT * EXCLUDE (loaded_at) FROM ({STAGE_IP_CLAIMS})
  QUALIFY ip_claim_id IS NULL OR load_id = max(load_id) OVER (PARTITION BY ip_claim_id))"""

DIM_MEMBER = f"""
SELECT DISTINCT member_id, member_first_name, member_last_name, dob, gender, zip
FROM (
  SELECT * FROM (
    SELECT * FROM ({STAGE_MEMBERS})
    QUALIFY load_id = max(load_id) OVER (PARTITION BY member_id))
  QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY member_id))"""

DIM_PROVIDER = f"""
SELECT DISTINCT provider_id, provider_first_name, provider_last_name, credential, is_physician,
       specialty, provider_group, is_active, npi
FROM ({STAGE_PROVIDERS})
WHERE load_id = (SELECT max(load_id) FROM raw_providers)"""

MART_FINANCIAL_KPIS = f"""
WITH f AS ({CLAIM_LINE_FACT_BUILD}),
a AS (
  SELECT payer_type, count(DISTINCT member_id) AS members, count(DISTINCT claim_id) AS claims,
         {_money('charge_amount')} AS charge_sum, {_money('allowed_amount')} AS allowed_sum,
         {_money('paid_amount')} AS paid_sum
  FROM f GROUP BY payer_type)
SELECT payer_type, members, claims, charge_sum, allowed_sum, paid_sum,
       {_ratio('allowed_sum', 'charge_sum')} AS allowed_to_charge_ratio,
       {_ratio('paid_sum', 'allowed_sum')} AS paid_to_allowed_ratio,
       {_ratio('allowed_sum', 'members')} AS allowed_per_member,
       {_ratio('paid_sum', 'members')} AS paid_per_member
FROM a"""

MART_MONTHLY_TRENDS = f"""
WITH f AS ({CLAIM_LINE_FACT_BUILD}),
a AS (
  SELECT date_trunc('month', claim_start_date)::DATE AS month, payer_type, place_of_service,
         count(DISTINCT claim_id) AS claims, count(*) AS claim_lines,
         {_money('allowed_amount')} AS allowed_sum, {_money('paid_amount')} AS paid_sum
  FROM f GROUP BY ALL)
SELECT *, {_ratio('paid_sum', 'allowed_sum')} AS paid_to_allowed_ratio FROM a"""

MART_UTILIZATION_BY_PAYER = f"""
WITH f AS ({CLAIM_LINE_FACT_BUILD}),
a AS (
  SELECT payer_type, count(DISTINCT claim_id) AS op_claims,
         {_money('allowed_amount')} AS op_allowed, {_money('paid_amount')} AS op_paid,
         count(CASE WHEN NOT isnan(allowed_amount) THEN 1 END) AS n
  FROM f GROUP BY payer_type)
SELECT payer_type, op_claims, op_allowed, op_paid,
       {_ratio('op_allowed', 'n')} AS avg_allowed_per_line FROM a"""

MART_IP_DRG_SUMMARY = f"""
WITH s AS ({IP_CLAIM_FACT_BUILD})
SELECT payer_type, drg_code, drg_description, count(*) AS ip_stays,
       avg(length_of_stay)::DOUBLE AS avg_los,
       {_money('allowed_amount')} AS allowed_sum, {_money('paid_amount')} AS paid_sum
FROM s GROUP BY ALL"""

CHECK_NOT_NULL = f"SELECT * FROM ({CLAIM_LINE_FACT_BUILD}) WHERE member_id IS NULL"

CHECK_UNIQUE = f"""
SELECT member_id, count(*) AS n_records FROM ({DIM_MEMBER})
WHERE member_id IS NOT NULL GROUP BY member_id HAVING count(*) > 1"""

CHECK_RELATIONSHIPS = f"""
SELECT f.* FROM ({CLAIM_LINE_FACT_BUILD}) f
WHERE f.provider_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ({DIM_PROVIDER}) p WHERE p.provider_id = f.provider_id)"""

CHECK_ACCEPTED_VALUES = f"""
SELECT payer_type, count(*) AS n_records FROM ({CLAIM_LINE_FACT_BUILD})
WHERE payer_type IS NOT NULL
  AND payer_type NOT IN ('Commercial', 'Medicare Advantage', 'Medicare', 'Medicaid', 'Self Pay')
GROUP BY payer_type"""

PAYER_LIST = f"SELECT DISTINCT payer_type FROM ({CLAIM_LINE_FACT_BUILD})"

PAYER_FILTER = f"""
SELECT * FROM ({MART_MONTHLY_TRENDS}) WHERE payer_type IN ('Medicaid', 'Medicare')"""

LATE_ARRIVAL_PROFILE = f"""
WITH h AS (SELECT DISTINCT * FROM ({STAGE_CLAIMS_HEADER})),
d AS (SELECT load_id, claim_start_date, date_diff('day', claim_start_date, loaded_at::DATE) AS delay
      FROM h)
SELECT load_id,
       CASE WHEN claim_start_date IS NULL THEN 'unknown' WHEN delay <= 30 THEN '0-30'
            WHEN delay <= 90 THEN '31-90' WHEN delay <= 365 THEN '91-365' ELSE '366+' END
         AS lag_band,
       count(*) AS claims
FROM d GROUP BY ALL"""

ORPHAN_CLAIM_LINES = """
WITH h AS (SELECT claim_id, count(*) AS n FROM raw_claims_header WHERE claim_id IS NOT NULL
           GROUP BY claim_id),
l AS (SELECT claim_id, count(*) AS n FROM raw_claims_line WHERE claim_id IS NOT NULL
      GROUP BY claim_id)
SELECT l.claim_id, 'line_without_header' AS kind, l.n AS rows FROM l
WHERE l.claim_id NOT IN (SELECT claim_id FROM h)
UNION ALL
SELECT h.claim_id, 'header_without_lines' AS kind, h.n AS rows FROM h
WHERE h.claim_id NOT IN (SELECT claim_id FROM l)"""

CLAIM_VERSION_HISTORY = f"""
WITH l AS (SELECT DISTINCT * EXCLUDE (loaded_at) FROM ({STAGE_CLAIMS_LINE})
           WHERE claim_id IS NOT NULL),
v AS (SELECT claim_id, load_id,
             SUM(CASE WHEN NOT isnan(paid_amount) THEN TRY_CAST(paid_amount AS DECIMAL(20,2)) END)
               AS paid
      FROM l GROUP BY claim_id, load_id),
c AS (SELECT claim_id, count(*) AS versions, min(load_id) AS first_load_id,
             max(load_id) AS last_load_id, arg_min_null(paid, load_id) AS fp, arg_max_null(paid, load_id) AS lp
      FROM v GROUP BY claim_id HAVING count(*) >= 2)
SELECT claim_id, versions, first_load_id, last_load_id, fp::DOUBLE AS first_paid,
       lp::DOUBLE AS last_paid, (lp - fp)::DOUBLE AS paid_change FROM c"""

LOS_CONSISTENCY_CHECK = f"""
WITH s AS ({IP_CLAIM_FACT_BUILD}),
c AS (SELECT ip_claim_id, length_of_stay,
             date_diff('day', admit_date, discharge_date)::INTEGER AS computed_los FROM s)
SELECT ip_claim_id, length_of_stay, computed_los,
       CASE WHEN length_of_stay IS NULL OR computed_los IS NULL THEN 'missing'
            WHEN computed_los < 0 THEN 'negative'
            WHEN length_of_stay <> computed_los THEN 'mismatch' END AS issue
FROM c
WHERE length_of_stay IS NULL OR computed_los IS NULL OR computed_los < 0
   OR length_of_stay <> computed_los"""

TOP_CPT_BY_MONTH = f"""
WITH f AS ({CLAIM_LINE_FACT_BUILD}),
a AS (SELECT date_trunc('month', claim_start_date)::DATE AS month, cpt, count(*) AS claim_lines,
             {_money('allowed_amount')} AS allowed_sum
      FROM f WHERE claim_start_date IS NOT NULL AND cpt IS NOT NULL GROUP BY ALL)
SELECT month, cpt, rank::INTEGER AS rank, claim_lines, allowed_sum FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY allowed_sum DESC NULLS LAST, cpt)
    AS rank FROM a) WHERE rank <= 10"""

DIAGNOSIS_PREVALENCE = f"""
WITH f AS (SELECT member_id, icd10, year(claim_start_date) AS service_year
           FROM ({CLAIM_LINE_FACT_BUILD})
           WHERE member_id IS NOT NULL AND icd10 IS NOT NULL AND claim_start_date IS NOT NULL),
c AS (SELECT service_year, icd10, count(DISTINCT member_id) AS members FROM f GROUP BY ALL),
y AS (SELECT service_year, count(DISTINCT member_id) AS year_members FROM f GROUP BY ALL)
SELECT c.service_year::INTEGER AS service_year, icd10, members, year_members,
       members::DOUBLE / year_members AS share
FROM c JOIN y USING (service_year)"""

MEMBER_ANNUAL_COST = f"""
WITH l AS (SELECT member_id, year(claim_start_date) AS service_year,
                  count(DISTINCT claim_id) AS claims,
                  {_money('allowed_amount')} AS line_allowed, {_money('paid_amount')} AS line_paid
           FROM ({CLAIM_LINE_FACT_BUILD})
           WHERE member_id IS NOT NULL AND claim_start_date IS NOT NULL GROUP BY ALL),
s AS (SELECT member_id, year(admit_date) AS service_year, count(*) AS ip_stays,
             {_money('allowed_amount')} AS ip_allowed
      FROM ({IP_CLAIM_FACT_BUILD})
      WHERE member_id IS NOT NULL AND admit_date IS NOT NULL GROUP BY ALL)
SELECT coalesce(l.member_id, s.member_id) AS member_id,
       coalesce(l.service_year, s.service_year)::INTEGER AS service_year,
       coalesce(l.claims, 0) AS claims, l.line_allowed, l.line_paid,
       coalesce(s.ip_stays, 0) AS ip_stays, s.ip_allowed
FROM l FULL OUTER JOIN s ON l.member_id = s.member_id AND l.service_year = s.service_year"""

MEMBER_MULTI_PAYER = f"""
SELECT member_id, count(DISTINCT payer_type) AS payer_count,
       list_sort(list_distinct(list(payer_type))) AS payers, count(DISTINCT claim_id) AS claims
FROM ({CLAIM_LINE_FACT_BUILD})
WHERE member_id IS NOT NULL AND payer_type IS NOT NULL
GROUP BY member_id HAVING count(DISTINCT payer_type) >= 2"""

PROVIDER_HISTORY_SNAPSHOT = f"""
WITH s AS ({STAGE_PROVIDERS}),
t AS (SELECT load_id, min(loaded_at) AS run_ts FROM s GROUP BY load_id),
d AS (SELECT DISTINCT * EXCLUDE (loaded_at) FROM s),
bad AS (SELECT DISTINCT load_id FROM d GROUP BY load_id, provider_id HAVING count(*) > 1),
i AS (SELECT d.*, t.run_ts FROM d JOIN t USING (load_id)
      WHERE load_id NOT IN (SELECT load_id FROM bad)),
c AS (SELECT *, lag(load_id) OVER w AS pl, lag(specialty) OVER w AS ps,
             lag(provider_group) OVER w AS pg
      FROM i WINDOW w AS (PARTITION BY provider_id ORDER BY load_id)),
v AS (SELECT * FROM c WHERE pl IS NULL OR specialty IS DISTINCT FROM ps
                          OR provider_group IS DISTINCT FROM pg)
SELECT provider_id, provider_first_name, provider_last_name, credential, is_physician,
       specialty, provider_group, is_active, npi,
       md5(provider_id || '|' || strftime(run_ts, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
       run_ts AS updated_at, run_ts AS valid_from,
       lead(run_ts) OVER (PARTITION BY provider_id ORDER BY load_id) AS valid_to
FROM v"""

DIM_PROVIDER_CURRENT = f"SELECT * FROM ({PROVIDER_HISTORY_SNAPSHOT}) WHERE valid_to IS NULL"

MART_PROVIDER_SPECIALTY_MIX = f"""
WITH f AS ({CLAIM_LINE_FACT_BUILD}), c AS ({DIM_PROVIDER_CURRENT})
SELECT c.provider_group, c.specialty, f.payer_type, count(DISTINCT f.claim_id) AS claims,
       count(*) AS claim_lines, {_money('f.allowed_amount')} AS allowed_sum
FROM f JOIN c ON f.provider_id = c.provider_id GROUP BY ALL"""

MART_PROVIDER_GROUP_ASOF = f"""
WITH f AS ({CLAIM_LINE_FACT_BUILD}), h AS ({PROVIDER_HISTORY_SNAPSHOT})
SELECT h.provider_group, h.specialty, f.payer_type, count(*) AS claim_lines,
       {_money('f.allowed_amount')} AS allowed_sum
FROM f JOIN h ON f.provider_id = h.provider_id
 AND h.valid_from <= f.claim_start_date::TIMESTAMP
 AND f.claim_start_date::TIMESTAMP < coalesce(h.valid_to, TIMESTAMP '9999-12-31 00:00:00')
GROUP BY ALL"""


MEMBER_HISTORY_SNAPSHOT = f"""
WITH s AS ({STAGE_MEMBERS}),
t AS (SELECT load_id, min(loaded_at) AS run_ts FROM s GROUP BY load_id),
d AS (SELECT * FROM (SELECT DISTINCT * FROM s)
      QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY member_id, load_id)),
e AS (SELECT DISTINCT * EXCLUDE (loaded_at) FROM d),
bad AS (SELECT DISTINCT load_id FROM e GROUP BY load_id, member_id HAVING count(*) > 1),
i AS (SELECT e.*, t.run_ts FROM e JOIN t USING (load_id)
      WHERE load_id NOT IN (SELECT load_id FROM bad)),
c AS (SELECT *, lag(load_id) OVER w AS pl, lag(insurance_name) OVER w AS pi,
             lag(plan_name) OVER w AS pn, lag(plan_id) OVER w AS pp
      FROM i WINDOW w AS (PARTITION BY member_id ORDER BY load_id)),
v AS (SELECT * FROM c WHERE pl IS NULL OR insurance_name IS DISTINCT FROM pi
                          OR plan_name IS DISTINCT FROM pn OR plan_id IS DISTINCT FROM pp)
SELECT member_id, member_first_name, member_last_name, dob, gender, zip, payer_type,
       insurance_name, plan_name, plan_id,
       md5(member_id || '|' || strftime(run_ts, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
       run_ts AS updated_at, run_ts AS valid_from,
       lead(run_ts) OVER (PARTITION BY member_id ORDER BY load_id) AS valid_to
FROM v"""

DIM_MEMBER_CURRENT = f"SELECT * FROM ({MEMBER_HISTORY_SNAPSHOT}) WHERE valid_to IS NULL"

CURRENT_PROVIDER_JOIN = f"""
SELECT f.*, c.provider_group, c.specialty
FROM ({CLAIM_LINE_FACT_BUILD}) f JOIN ({DIM_PROVIDER_CURRENT}) c ON f.provider_id = c.provider_id"""

PROVIDER_ASOF_JOIN = f"""
SELECT f.*, h.provider_group, h.specialty, h.valid_from
FROM ({CLAIM_LINE_FACT_BUILD}) f JOIN ({PROVIDER_HISTORY_SNAPSHOT}) h
  ON f.provider_id = h.provider_id AND h.valid_from <= f.claim_start_date::TIMESTAMP
 AND f.claim_start_date::TIMESTAMP < coalesce(h.valid_to, TIMESTAMP '9999-12-31 00:00:00')"""

MEMBER_PLAN_ASOF_JOIN = f"""
SELECT f.claim_id, f.line_num, f.member_id, f.claim_start_date, f.plan_id AS claim_plan_id,
       h.plan_id AS member_plan_id,
       coalesce(f.plan_id IS NOT NULL AND h.plan_id IS NOT NULL AND f.plan_id = h.plan_id, false)
         AS plan_matches
FROM ({CLAIM_LINE_FACT_BUILD}) f JOIN ({MEMBER_HISTORY_SNAPSHOT}) h
  ON f.member_id = h.member_id AND h.valid_from <= f.claim_start_date::TIMESTAMP
 AND f.claim_start_date::TIMESTAMP < coalesce(h.valid_to, TIMESTAMP '9999-12-31 00:00:00')"""

DEFAULT_PAYERS = f"""
SELECT payer_type FROM (SELECT DISTINCT payer_type FROM ({CLAIM_LINE_FACT_BUILD}))
ORDER BY payer_type NULLS LAST LIMIT 3"""

_SELECTED = f"payer_type IN (SELECT payer_type FROM ({DEFAULT_PAYERS}) WHERE payer_type IS NOT NULL)"

REPORT_KPIS = f"SELECT * FROM ({MART_FINANCIAL_KPIS}) WHERE {_SELECTED}"

REPORT_MONTHLY = f"""
SELECT month, payer_type, claims, allowed_sum, paid_sum FROM ({MART_MONTHLY_TRENDS})
WHERE {_SELECTED}"""

REPORT_UTILIZATION = f"SELECT * FROM ({MART_UTILIZATION_BY_PAYER}) WHERE {_SELECTED}"

REPORT_SPECIALTY_MIX = f"""
SELECT provider_group, specialty, payer_type, claims, allowed_sum FROM ({MART_PROVIDER_SPECIALTY_MIX})
WHERE {_SELECTED}
ORDER BY allowed_sum DESC NULLS FIRST, provider_group NULLS LAST, specialty NULLS LAST,
         payer_type NULLS LAST
LIMIT 500"""

REPORT_DRG = f"""
SELECT * FROM ({MART_IP_DRG_SUMMARY}) WHERE {_SELECTED}
ORDER BY allowed_sum DESC NULLS FIRST, payer_type NULLS LAST, drg_code NULLS LAST,
         drg_description NULLS LAST
LIMIT 200"""

EXECUTIVE_SUMMARY = f"""
WITH r AS ({REPORT_KPIS}),
t AS (SELECT count(*) AS n, coalesce(sum(claims), 0)::BIGINT AS total_claims,
             coalesce(sum(members), 0)::BIGINT AS total_members,
             coalesce(sum(allowed_sum::DECIMAL(20,2)), 0)::DOUBLE AS total_allowed,
             coalesce(sum(paid_sum::DECIMAL(20,2)), 0)::DOUBLE AS total_paid FROM r)
SELECT total_claims, total_members, total_allowed, total_paid,
       CASE WHEN total_allowed = 0 THEN 0.0 ELSE total_paid / total_allowed END AS paid_to_allowed,
       CASE WHEN total_claims = 0 THEN 0.0 ELSE total_allowed / total_claims END
         AS allowed_per_claim,
       CASE WHEN total_claims = 0 THEN 0.0 ELSE total_paid / total_claims END AS paid_per_claim
FROM t WHERE n > 0"""

PAYER_AMOUNTS_LONG = f"""
SELECT payer_type, 'Allowed' AS metric, allowed_sum AS amount FROM ({REPORT_KPIS})
UNION ALL
SELECT payer_type, 'Paid' AS metric, paid_sum AS amount FROM ({REPORT_KPIS})"""

REIMBURSEMENT_RANKING = f"SELECT payer_type, paid_to_allowed_ratio FROM ({REPORT_KPIS})"

COST_VS_UTILIZATION = f"SELECT payer_type, claims, allowed_sum, members FROM ({REPORT_KPIS})"

MONTHLY_TOTALS = f"""
SELECT month, coalesce(sum(allowed_sum::DECIMAL(20,2)), 0)::DOUBLE AS allowed_total,
       coalesce(sum(paid_sum::DECIMAL(20,2)), 0)::DOUBLE AS paid_total
FROM ({REPORT_MONTHLY}) WHERE month IS NOT NULL GROUP BY month"""

PAYER_TREND = f"""
SELECT month, payer_type, coalesce(sum(allowed_sum::DECIMAL(20,2)), 0)::DOUBLE AS allowed_total
FROM ({REPORT_MONTHLY}) WHERE month IS NOT NULL GROUP BY month, payer_type"""

TOP_DRGS = f"""
SELECT payer_type, drg_code, drg_description,
       concat_ws(' - ', drg_code, drg_description) AS drg_label, ip_stays, allowed_sum
FROM ({REPORT_DRG})
ORDER BY allowed_sum DESC NULLS LAST, payer_type NULLS LAST, drg_code NULLS LAST,
         drg_description NULLS LAST
LIMIT 15"""

SPECIALTY_HIERARCHY = f"""
WITH r AS (SELECT * FROM ({REPORT_SPECIALTY_MIX})
           ORDER BY allowed_sum DESC NULLS FIRST, provider_group NULLS LAST,
                    specialty NULLS LAST, payer_type NULLS LAST LIMIT 200)
SELECT 'group' AS level, provider_group, NULL::VARCHAR AS specialty,
       coalesce(sum(allowed_sum::DECIMAL(20,2)), 0)::DOUBLE AS allowed_total
FROM r GROUP BY provider_group
UNION ALL
SELECT 'specialty' AS level, provider_group, specialty,
       coalesce(sum(allowed_sum::DECIMAL(20,2)), 0)::DOUBLE AS allowed_total
FROM r GROUP BY provider_group, specialty"""

_NEWEST = "(SELECT max(load_id) FROM raw_claims_header)"

_EARLIER_FACT = (CLAIM_LINE_FACT_BUILD
                 .replace("FROM raw_claims_header", f"FROM raw_claims_header WHERE load_id < {_NEWEST}")
                 .replace("FROM raw_claims_line", f"FROM raw_claims_line WHERE load_id < {_NEWEST}"))

_NEWEST_BATCH = f"""
SELECT DISTINCT l.claim_id, l.line_num, h.member_id, h.provider_id, h.claim_start_date,
       h.claim_end_date, h.place_of_service, h.payer_type, h.insurance_name, h.plan_name,
       h.plan_id, l.cpt, l.modifier_1, l.modifier_2, l.icd10, l.units, l.charge_amount,
       l.allowed_amount, l.paid_amount, l.charge_amount - l.allowed_amount AS contractual_adjustment,
       l.allowed_amount - l.paid_amount AS member_or_other_responsibility
FROM (SELECT * FROM ({STAGE_CLAIMS_LINE}) WHERE load_id = {_NEWEST}) l
JOIN (SELECT * FROM ({STAGE_CLAIMS_HEADER}) WHERE load_id = {_NEWEST}) h ON l.claim_id = h.claim_id"""

LOOKBACK_FILTER = f"""
WITH b AS ({_NEWEST_BATCH}), m AS (SELECT max(claim_start_date) AS top FROM ({_EARLIER_FACT}))
SELECT b.* FROM b, m
WHERE m.top IS NULL OR b.claim_start_date >= m.top - INTERVAL 7 DAY"""

FACT_UPSERT = f"""
WITH b AS ({_NEWEST_BATCH}), t AS ({_EARLIER_FACT})
SELECT t.* FROM t
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.claim_id = t.claim_id AND b.line_num = t.line_num)
UNION ALL
SELECT * FROM b"""

FACT_SCHEMA_SYNC = f"""
SELECT claim_id, line_num, member_id, provider_id, claim_start_date, claim_end_date,
       place_of_service, payer_type, insurance_name, plan_name, plan_id, cpt,
       CASE WHEN src = 't' THEN NULL ELSE modifier_1 END AS modifier_1, modifier_2, icd10, units,
       charge_amount, allowed_amount, paid_amount, contractual_adjustment,
       member_or_other_responsibility
FROM (
  WITH b AS ({_NEWEST_BATCH}), t AS ({_EARLIER_FACT})
  SELECT t.*, 't' AS src FROM t
  WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.claim_id = t.claim_id AND b.line_num = t.line_num)
  UNION ALL
  SELECT b.*, 'b' AS src FROM b)"""

READMISSION_30_DAY = f"""
WITH s AS (SELECT * FROM ({IP_CLAIM_FACT_BUILD})
           WHERE member_id IS NOT NULL AND admit_date IS NOT NULL AND discharge_date IS NOT NULL),
p AS (SELECT a.ip_claim_id, a.member_id, a.discharge_date, b.ip_claim_id AS readmit_claim_id,
             b.admit_date AS readmit_date,
             row_number() OVER (PARTITION BY a.ip_claim_id, a.member_id, a.admit_date,
                                             a.discharge_date
                                ORDER BY b.admit_date, b.ip_claim_id) AS rn
      FROM s a JOIN s b ON a.member_id = b.member_id AND a.ip_claim_id <> b.ip_claim_id
       AND b.admit_date >= a.discharge_date AND b.admit_date <= a.discharge_date + INTERVAL 30 DAY)
SELECT ip_claim_id, member_id, discharge_date, readmit_claim_id, readmit_date,
       date_diff('day', discharge_date, readmit_date)::INTEGER AS days_between
FROM p WHERE rn = 1"""

ROLLING_12_MONTH_ALLOWED = f"""
WITH m AS (SELECT payer_type, month, sum(allowed_sum::DECIMAL(20,2)) AS a
           FROM ({MART_MONTHLY_TRENDS}) WHERE month IS NOT NULL GROUP BY ALL)
SELECT x.payer_type, x.month, x.a::DOUBLE AS month_allowed,
       (SELECT sum(y.a) FROM m y WHERE y.payer_type IS NOT DISTINCT FROM x.payer_type
          AND y.month > x.month - INTERVAL 12 MONTH AND y.month <= x.month)::DOUBLE
         AS rolling_allowed
FROM m x"""

PROVIDER_RANK_IN_SPECIALTY = f"""
WITH a AS (SELECT specialty, provider_id, count(DISTINCT claim_id) AS claims,
                  {_money('allowed_amount')} AS allowed_sum
           FROM ({CURRENT_PROVIDER_JOIN}) GROUP BY ALL)
SELECT specialty, provider_id, rank::INTEGER AS rank, claims, allowed_sum FROM (
  SELECT *, row_number() OVER (PARTITION BY specialty ORDER BY allowed_sum DESC NULLS LAST,
                               provider_id) AS rank FROM a) WHERE rank <= 5"""

DUPLICATE_BILLING_SUSPECTS = f"""
SELECT member_id, provider_id, claim_start_date, cpt, charge_amount,
       count(DISTINCT claim_id) AS claims, list_sort(list_distinct(list(claim_id))) AS claim_ids
FROM ({CLAIM_LINE_FACT_BUILD})
WHERE member_id IS NOT NULL AND provider_id IS NOT NULL AND claim_start_date IS NOT NULL
  AND cpt IS NOT NULL AND charge_amount IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT claim_id) >= 2"""


MEMBER_CARE_EPISODES = f"""
WITH f AS (SELECT * FROM ({CLAIM_LINE_FACT_BUILD})
           WHERE member_id IS NOT NULL AND claim_start_date IS NOT NULL),
d AS (SELECT DISTINCT member_id, claim_start_date FROM f),
g AS (SELECT *, CASE WHEN date_diff('day', lag(claim_start_date) OVER w, claim_start_date) > 30
                     THEN 1 ELSE 0 END AS brk
      FROM d WINDOW w AS (PARTITION BY member_id ORDER BY claim_start_date)),
e AS (SELECT member_id, claim_start_date,
             sum(brk) OVER (PARTITION BY member_id ORDER BY claim_start_date) AS ep FROM g)
SELECT f.member_id, min(f.claim_start_date) AS episode_start,
       max(f.claim_start_date) AS episode_end, count(DISTINCT f.claim_id) AS claims,
       {_money('f.allowed_amount')} AS allowed_sum
FROM f JOIN e USING (member_id, claim_start_date) GROUP BY f.member_id, e.ep"""

PROVIDER_GROUP_DRIFT = f"""
WITH a AS ({PROVIDER_ASOF_JOIN}), c AS ({DIM_PROVIDER_CURRENT})
SELECT a.provider_group AS asof_group, c.provider_group AS current_group, count(*) AS claim_lines,
       {_money('a.allowed_amount')} AS allowed_sum
FROM a JOIN c ON a.provider_id = c.provider_id
WHERE a.provider_group IS DISTINCT FROM c.provider_group GROUP BY ALL"""

PROVIDER_COST_OUTLIERS = f"""
WITH l AS (SELECT * FROM ({CURRENT_PROVIDER_JOIN})
           WHERE allowed_amount IS NOT NULL AND NOT isnan(allowed_amount)),
p AS (SELECT provider_id, specialty, count(*) AS lines,
             {_money('allowed_amount')} / count(*) AS mean_allowed
      FROM l GROUP BY ALL HAVING count(*) >= 20),
s AS (SELECT specialty, avg(mean_allowed) AS spec_mean, stddev_samp(mean_allowed) AS spec_sd
      FROM p GROUP BY specialty),
z AS (SELECT p.*, s.spec_mean, s.spec_sd,
             CASE WHEN s.spec_sd IS NULL OR s.spec_sd = 0 THEN NULL
                  ELSE (p.mean_allowed - s.spec_mean) / s.spec_sd END AS z
      FROM p JOIN s ON p.specialty IS NOT DISTINCT FROM s.specialty)
SELECT * FROM z WHERE z > 3"""

_CAST_CHECKS = [
    ("raw_claims_header", "claim_start_date", _date), ("raw_claims_header", "claim_end_date", _date),
    ("raw_claims_line", "line_num", _int), ("raw_claims_line", "units", _int),
    ("raw_claims_line", "charge_amount", _dbl), ("raw_claims_line", "allowed_amount", _dbl),
    ("raw_claims_line", "paid_amount", _dbl),
    ("raw_ip_claims", "admit_date", _date), ("raw_ip_claims", "discharge_date", _date),
    ("raw_ip_claims", "length_of_stay", _int), ("raw_ip_claims", "charge_amount", _dbl),
    ("raw_ip_claims", "allowed_amount", _dbl), ("raw_ip_claims", "paid_amount", _dbl),
    ("raw_members", "dob", _date),
    ("raw_providers", "is_physician", _bool), ("raw_providers", "is_active", _bool),
]

STAGING_CAST_FAILURES = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, '{c}' AS column_name, load_id,
       count(CASE WHEN {c} IS NOT NULL AND ({fn(c)}) IS NULL THEN 1 END) AS failures,
       count({c}) AS raw_values,
       list_sort(list_distinct(list({c}) FILTER (WHERE {c} IS NOT NULL AND ({fn(c)}) IS NULL)))[1:3]
         AS examples
FROM {t} GROUP BY load_id
HAVING count(CASE WHEN {c} IS NOT NULL AND ({fn(c)}) IS NULL THEN 1 END) > 0"""
                                        for t, c, fn in _CAST_CHECKS)

STREAMING_LOAD_TOTALS = f"""
WITH l AS ({STAGE_CLAIMS_LINE})
SELECT load_id, min(loaded_at) AS window_start, count(*) AS lines,
       count(DISTINCT claim_id) AS distinct_claims, {_money('charge_amount')} AS charge_sum,
       {_money('allowed_amount')} AS allowed_sum, {_money('paid_amount')} AS paid_sum
FROM l GROUP BY load_id"""

STREAMING_LATE_LINE_MONITOR = f"""
WITH h AS (SELECT DISTINCT * FROM ({STAGE_CLAIMS_HEADER})),
d AS (SELECT load_id, date_diff('day', claim_start_date, loaded_at::DATE) AS delay FROM h)
SELECT load_id, count(delay) AS claims, count(CASE WHEN delay > 90 THEN 1 END) AS late_claims,
       max(delay)::INTEGER AS max_delay_days
FROM d GROUP BY load_id"""

STREAMING_CLAIM_LINE_INGEST = f"""
WITH h AS (SELECT DISTINCT * EXCLUDE (loaded_at) FROM ({STAGE_CLAIMS_HEADER})),
l AS (SELECT DISTINCT * EXCLUDE (loaded_at) FROM ({STAGE_CLAIMS_LINE})),
j AS (SELECT DISTINCT l.claim_id, l.line_num, h.member_id, h.provider_id, h.claim_start_date,
             h.claim_end_date, h.place_of_service, h.payer_type, h.insurance_name, h.plan_name,
             h.plan_id, l.cpt, l.modifier_1, l.modifier_2, l.icd10, l.units, l.charge_amount,
             l.allowed_amount, l.paid_amount,
             l.charge_amount - l.allowed_amount AS contractual_adjustment,
             l.allowed_amount - l.paid_amount AS member_or_other_responsibility, l.load_id
      FROM l JOIN h ON l.claim_id = h.claim_id AND l.load_id = h.load_id)
SELECT DISTINCT {FACT_COLUMNS} FROM j
QUALIFY claim_id IS NULL OR line_num IS NULL
     OR load_id = max(load_id) OVER (PARTITION BY claim_id, line_num)"""

BI_VIEWS = f"""
SELECT 'pbi_financial_kpis' AS view_name, (SELECT count(*) FROM ({MART_FINANCIAL_KPIS})) AS n_rows
UNION ALL SELECT 'pbi_monthly_trends', (SELECT count(*) FROM ({MART_MONTHLY_TRENDS}))
UNION ALL SELECT 'pbi_utilization_by_payer', (SELECT count(*) FROM ({MART_UTILIZATION_BY_PAYER}))
UNION ALL SELECT 'pbi_ip_drg_summary', (SELECT count(*) FROM ({MART_IP_DRG_SUMMARY}))
UNION ALL SELECT 'pbi_provider_specialty_mix',
                 (SELECT count(*) FROM ({MART_PROVIDER_SPECIALTY_MIX}))
UNION ALL SELECT 'pbi_provider_group_asof', (SELECT count(*) FROM ({MART_PROVIDER_GROUP_ASOF}))"""


def _nn(table_sql: str, table: str, col: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, 'not_null' AS check_name, "
            f"(SELECT count(*) FROM ({table_sql}) WHERE {col} IS NULL) AS failures")


def _uq(table_sql: str, table: str, col: str) -> str:
    return (f"SELECT '{table}', '{col}', 'unique', (SELECT count(*) FROM (SELECT {col} "
            f"FROM ({table_sql}) WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1))")


def _rel(child_sql: str, child: str, col: str, parent_sql: str) -> str:
    return (f"SELECT '{child}', '{col}', 'relationships', (SELECT count(*) FROM ({child_sql}) c "
            f"WHERE c.{col} IS NOT NULL AND c.{col} NOT IN "
            f"(SELECT {col} FROM ({parent_sql}) WHERE {col} IS NOT NULL))")


DATA_QUALITY_REPORT = "SELECT *, failures = 0 AS passed FROM (\n" + "\nUNION ALL\n".join([
    _nn(DIM_MEMBER, "dim_member", "member_id"), _uq(DIM_MEMBER, "dim_member", "member_id"),
    _nn(DIM_MEMBER_CURRENT, "dim_member_current", "member_id"),
    _uq(DIM_MEMBER_CURRENT, "dim_member_current", "member_id"),
    _nn(DIM_PROVIDER, "dim_provider", "provider_id"),
    _uq(DIM_PROVIDER, "dim_provider", "provider_id"),
    _nn(DIM_PROVIDER_CURRENT, "dim_provider_current", "provider_id"),
    _uq(DIM_PROVIDER_CURRENT, "dim_provider_current", "provider_id"),
    _nn(IP_CLAIM_FACT_BUILD, "fct_ip_claim", "ip_claim_id"),
    _uq(IP_CLAIM_FACT_BUILD, "fct_ip_claim", "ip_claim_id"),
    _nn(CLAIM_LINE_FACT_BUILD, "fct_claim_line", "claim_id"),
    _nn(CLAIM_LINE_FACT_BUILD, "fct_claim_line", "line_num"),
    _nn(CLAIM_LINE_FACT_BUILD, "fct_claim_line", "member_id"),
    _nn(CLAIM_LINE_FACT_BUILD, "fct_claim_line", "provider_id"),
    _rel(CLAIM_LINE_FACT_BUILD, "fct_claim_line", "member_id", DIM_MEMBER),
    _rel(IP_CLAIM_FACT_BUILD, "fct_ip_claim", "member_id", DIM_MEMBER),
    _rel(CLAIM_LINE_FACT_BUILD, "fct_claim_line", "provider_id", DIM_PROVIDER),
    _rel(IP_CLAIM_FACT_BUILD, "fct_ip_claim", "provider_id", DIM_PROVIDER),
    f"SELECT 'fct_claim_line', 'payer_type', 'accepted_values', "
    f"(SELECT coalesce(sum(n_records), 0) FROM ({CHECK_ACCEPTED_VALUES}))",
    _nn(MART_FINANCIAL_KPIS, "mart_financial_kpis", "payer_type"),
    _nn(MART_MONTHLY_TRENDS, "mart_monthly_trends", "month"),
]) + "\n)"


def _cur(c: str) -> str:
    return f"'$' || format('{{:,.2f}}', {c})"


FORMAT_REPORT = f"""
SELECT payer_type, format('{{:,}}', members) AS members, format('{{:,}}', claims) AS claims,
       {_cur('charge_sum')} AS charge_sum, {_cur('allowed_sum')} AS allowed_sum,
       {_cur('paid_sum')} AS paid_sum,
       format('{{:.1f}}', allowed_to_charge_ratio * 100) || '%' AS allowed_to_charge_ratio,
       format('{{:.1f}}', paid_to_allowed_ratio * 100) || '%' AS paid_to_allowed_ratio,
       {_cur('allowed_per_member')} AS allowed_per_member,
       {_cur('paid_per_member')} AS paid_per_member
FROM ({REPORT_KPIS})"""

CSV_EXPORT = f"""
SELECT payer_type, drg_code, drg_description, ip_stays::VARCHAR AS ip_stays,
       avg_los::VARCHAR AS avg_los, allowed_sum::VARCHAR AS allowed_sum,
       paid_sum::VARCHAR AS paid_sum
FROM ({REPORT_DRG})"""


def _cents(c: str) -> str:
    return f"coalesce(SUM(CASE WHEN NOT isnan({c}) THEN TRY_CAST({c} AS DECIMAL(20,2)) END), 0)"


INPATIENT_EPISODE_COST = f"""
WITH s AS (
  SELECT * FROM ({IP_CLAIM_FACT_BUILD})
  WHERE member_id IS NOT NULL AND admit_date IS NOT NULL AND discharge_date IS NOT NULL
), l AS (
  SELECT s.ip_claim_id,
         {_cents("CASE WHEN claim_start_date BETWEEN admit_date AND discharge_date THEN l.allowed_amount END")} AS during,
         {_cents("CASE WHEN claim_start_date > discharge_date THEN l.allowed_amount END")} AS later
  FROM s JOIN ({CLAIM_LINE_FACT_BUILD}) l ON l.member_id = s.member_id AND claim_start_date <= discharge_date + 30
  GROUP BY ALL
), r AS (
  SELECT s.ip_claim_id, {_cents('o.allowed_amount')} AS again
  FROM s JOIN s o ON o.member_id = s.member_id AND o.ip_claim_id <> s.ip_claim_id
                 AND o.admit_date BETWEEN s.discharge_date AND s.discharge_date + 30
  GROUP BY ALL
), c AS (
  SELECT s.ip_claim_id, member_id, drg_code, discharge_date,
         coalesce(CASE WHEN NOT isnan(allowed_amount) THEN TRY_CAST(allowed_amount AS DECIMAL(20,2)) END, 0) AS own,
         coalesce(during, 0) AS during, coalesce(later, 0) AS later, coalesce(again, 0) AS again
  FROM s LEFT JOIN l USING (ip_claim_id) LEFT JOIN r USING (ip_claim_id))
SELECT ip_claim_id, member_id, drg_code, discharge_date, own::DOUBLE AS stay_allowed,
       during::DOUBLE AS during_allowed, later::DOUBLE AS after_allowed, again::DOUBLE AS readmit_allowed,
       (own + during + later + again)::DOUBLE AS episode_allowed
FROM c"""

PAYER_MEMBER_MONTHS = """
WITH r AS (SELECT DISTINCT member_id, payer_type, load_id, loaded_at, date_trunc('month', loaded_at)::DATE AS seen
           FROM raw_members),
m AS (SELECT unnest(generate_series(min(seen), max(seen), INTERVAL 1 MONTH))::DATE AS month FROM r),
p AS (SELECT month, member_id, payer_type FROM m JOIN r ON seen <= month
      QUALIFY row_number() OVER (PARTITION BY month, member_id
                                 ORDER BY load_id DESC, loaded_at DESC, payer_type NULLS LAST) = 1)
SELECT payer_type, month, count(*) AS member_months FROM p GROUP BY ALL"""

PAYER_PMPM_COST = f"""
WITH e AS (
  SELECT payer_type, date_trunc('month', claim_start_date)::DATE AS month, allowed_amount AS line,
         NULL::DOUBLE AS stay, paid_amount AS paid, 0 AS n
  FROM ({CLAIM_LINE_FACT_BUILD}) WHERE claim_start_date IS NOT NULL
  UNION ALL
  SELECT payer_type, date_trunc('month', admit_date)::DATE, NULL, allowed_amount, paid_amount, 0
  FROM ({IP_CLAIM_FACT_BUILD}) WHERE admit_date IS NOT NULL
  UNION ALL SELECT payer_type, month, NULL, NULL, NULL, member_months FROM ({PAYER_MEMBER_MONTHS})
), a AS (
  SELECT payer_type, month, sum(n)::BIGINT AS member_months, {_cents('line')} AS line, {_cents('stay')} AS stay,
         {_cents('paid')}::DOUBLE AS paid_sum
  FROM e GROUP BY ALL)
SELECT payer_type, month, member_months, line::DOUBLE AS line_allowed, stay::DOUBLE AS stay_allowed,
       (line + stay)::DOUBLE AS allowed_sum, paid_sum,
       {_ratio('(line + stay)', 'member_months')} AS allowed_pmpm, {_ratio('paid_sum', 'member_months')} AS paid_pmpm
FROM a"""

PROVIDER_GROUP_PRICE_INDEX = f"""
WITH l AS (
  SELECT provider_group, payer_type, cpt, units, TRY_CAST(allowed_amount AS DECIMAL(20,2)) AS allowed
  FROM ({CURRENT_PROVIDER_JOIN})
  WHERE cpt IS NOT NULL AND units > 0 AND allowed_amount > 0 AND NOT isnan(allowed_amount)
), p AS (SELECT *, sum(allowed) OVER w::DOUBLE / sum(units) OVER w AS price FROM l WINDOW w AS (PARTITION BY payer_type, cpt)
), a AS (
  SELECT provider_group, payer_type, count(*) AS claim_lines, sum(allowed)::DOUBLE AS allowed_sum,
         sum(units * price) AS expected_allowed
  FROM p GROUP BY ALL)
SELECT *, {_ratio('allowed_sum', 'expected_allowed')} AS price_index FROM a"""

# The fact as it stood at the end of every month, built anew each time.
CLAIM_RUNOUT_FORECAST = f"""
WITH l AS (SELECT *, date_trunc('month', loaded_at)::DATE AS seen FROM ({STAGE_CLAIMS_LINE})),
h AS (SELECT *, date_trunc('month', loaded_at)::DATE AS seen FROM ({STAGE_CLAIMS_HEADER})),
m AS (SELECT unnest(generate_series(min(seen), max(seen), INTERVAL 1 MONTH))::DATE AS t
      FROM (SELECT seen FROM l UNION ALL SELECT seen FROM h)),
lt AS (
  SELECT DISTINCT t, claim_id, line_num, cpt, modifier_1, modifier_2, icd10, units, charge_amount, allowed_amount,
         paid_amount
  FROM (SELECT * FROM m JOIN l ON seen <= t
        QUALIFY claim_id IS NULL OR line_num IS NULL
             OR load_id = max(load_id) OVER (PARTITION BY t, claim_id, line_num))),
ht AS (
  SELECT DISTINCT t, claim_id, member_id, provider_id, claim_start_date, claim_end_date, place_of_service,
         payer_type, insurance_name, plan_name, plan_id
  FROM (SELECT * FROM m JOIN h ON seen <= t QUALIFY load_id = max(load_id) OVER (PARTITION BY t, claim_id))),
c AS (SELECT date_trunc('month', claim_start_date)::DATE AS s, t, {_cents('paid_amount')}::DOUBLE AS paid
      FROM lt JOIN ht USING (t, claim_id) WHERE claim_start_date IS NOT NULL GROUP BY ALL),
g AS (SELECT s, t, date_diff('month', s, t) AS d, coalesce(paid, 0) AS paid
      FROM (SELECT DISTINCT s FROM c) JOIN m ON t >= s LEFT JOIN c USING (s, t)),
f AS (SELECT a.d, coalesce(sum(b.paid) / nullif(sum(a.paid), 0), 1) AS growth
      FROM g a JOIN g b ON a.s = b.s AND b.d = a.d + 1 GROUP BY a.d),
top AS (SELECT max(t) AS t FROM m)
SELECT c.s AS service_month, date_diff('month', c.s, t)::INT AS months_developed, paid AS paid_to_date,
       coalesce((SELECT product(growth) FROM f WHERE d >= date_diff('month', c.s, c.t)), 1) AS development_factor,
       paid * coalesce((SELECT product(growth) FROM f WHERE d >= date_diff('month', c.s, c.t)), 1) AS projected_paid
FROM c JOIN top USING (t) WHERE s <= t"""


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB statement."""
    return {
        "stage_claims_header": STAGE_CLAIMS_HEADER,
        "stage_claims_line": STAGE_CLAIMS_LINE,
        "stage_ip_claims": STAGE_IP_CLAIMS,
        "stage_members": STAGE_MEMBERS,
        "stage_providers": STAGE_PROVIDERS,
        "claim_line_fact_build": CLAIM_LINE_FACT_BUILD,
        "ip_claim_fact_build": IP_CLAIM_FACT_BUILD,
        "dim_member": DIM_MEMBER,
        "dim_provider": DIM_PROVIDER,
        "seed_provider_directory": DIM_PROVIDER,
        "mart_financial_kpis": MART_FINANCIAL_KPIS,
        "warehouse_build": MART_FINANCIAL_KPIS,
        "mart_monthly_trends": MART_MONTHLY_TRENDS,
        "mart_utilization_by_payer": MART_UTILIZATION_BY_PAYER,
        "mart_ip_drg_summary": MART_IP_DRG_SUMMARY,
        "check_not_null": CHECK_NOT_NULL,
        "check_unique": CHECK_UNIQUE,
        "check_relationships": CHECK_RELATIONSHIPS,
        "check_accepted_values": CHECK_ACCEPTED_VALUES,
        "payer_list": PAYER_LIST,
        "payer_filter": PAYER_FILTER,
        "late_arrival_profile": LATE_ARRIVAL_PROFILE,
        "orphan_claim_lines": ORPHAN_CLAIM_LINES,
        "claim_version_history": CLAIM_VERSION_HISTORY,
        "los_consistency_check": LOS_CONSISTENCY_CHECK,
        "top_cpt_by_month": TOP_CPT_BY_MONTH,
        "diagnosis_prevalence": DIAGNOSIS_PREVALENCE,
        "member_annual_cost": MEMBER_ANNUAL_COST,
        "member_multi_payer": MEMBER_MULTI_PAYER,
        "provider_history_snapshot": PROVIDER_HISTORY_SNAPSHOT,
        "dim_provider_current": DIM_PROVIDER_CURRENT,
        "mart_provider_specialty_mix": MART_PROVIDER_SPECIALTY_MIX,
        "mart_provider_group_asof": MART_PROVIDER_GROUP_ASOF,
        "member_history_snapshot": MEMBER_HISTORY_SNAPSHOT,
        "dim_member_current": DIM_MEMBER_CURRENT,
        "current_provider_join": CURRENT_PROVIDER_JOIN,
        "provider_asof_join": PROVIDER_ASOF_JOIN,
        "member_plan_asof_join": MEMBER_PLAN_ASOF_JOIN,
        "default_payers": DEFAULT_PAYERS,
        "report_kpis": REPORT_KPIS,
        "report_monthly": REPORT_MONTHLY,
        "report_utilization": REPORT_UTILIZATION,
        "report_specialty_mix": REPORT_SPECIALTY_MIX,
        "report_drg": REPORT_DRG,
        "executive_summary": EXECUTIVE_SUMMARY,
        "payer_amounts_long": PAYER_AMOUNTS_LONG,
        "reimbursement_ranking": REIMBURSEMENT_RANKING,
        "cost_vs_utilization": COST_VS_UTILIZATION,
        "monthly_totals": MONTHLY_TOTALS,
        "payer_trend": PAYER_TREND,
        "top_drgs": TOP_DRGS,
        "specialty_hierarchy": SPECIALTY_HIERARCHY,
        "lookback_filter": LOOKBACK_FILTER,
        "fact_upsert": FACT_UPSERT,
        "fact_schema_sync": FACT_SCHEMA_SYNC,
        "readmission_30_day": READMISSION_30_DAY,
        "rolling_12_month_allowed": ROLLING_12_MONTH_ALLOWED,
        "provider_rank_in_specialty": PROVIDER_RANK_IN_SPECIALTY,
        "duplicate_billing_suspects": DUPLICATE_BILLING_SUSPECTS,
        "member_care_episodes": MEMBER_CARE_EPISODES,
        "provider_group_drift": PROVIDER_GROUP_DRIFT,
        "provider_cost_outliers": PROVIDER_COST_OUTLIERS,
        "staging_cast_failures": STAGING_CAST_FAILURES,
        "streaming_load_totals": STREAMING_LOAD_TOTALS,
        "streaming_late_line_monitor": STREAMING_LATE_LINE_MONITOR,
        "streaming_claim_line_ingest": STREAMING_CLAIM_LINE_INGEST,
        "bi_views": BI_VIEWS,
        "data_quality_report": DATA_QUALITY_REPORT,
        "format_report": FORMAT_REPORT,
        "csv_export": CSV_EXPORT,
        "inpatient_episode_cost": INPATIENT_EPISODE_COST,
        "payer_member_months": PAYER_MEMBER_MONTHS,
        "payer_pmpm_cost": PAYER_PMPM_COST,
        "provider_group_price_index": PROVIDER_GROUP_PRICE_INDEX,
        "claim_runout_forecast": CLAIM_RUNOUT_FORECAST,
    }
