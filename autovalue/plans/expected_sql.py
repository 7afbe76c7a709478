"""DuckDB SQL that states what several jobs return.

The input tables are registered as views under their own names
(``car_listings``, ``vendor_listings``, ``price_requests``,
``model_catalog``).  The test suite runs each statement and compares it with
the Spark job of the same name.  The statements are written independently
of the Spark code: window ranks instead of hash histograms, plain joins
instead of broadcasts, DuckDB's JSON-to-MAP cast instead of ``from_json``.
"""

from __future__ import annotations

# The NA words, as a SQL list.
_NA = ("('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', "
       "'<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')")

# Python's str.split() white space, as an RE2 class.
_WS = r"\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"


def _nulled(col: str) -> str:
    return f"CASE WHEN {col} IN {_NA} THEN NULL ELSE {col} END AS {col}"


def _digits(expr: str, typ: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]+') THEN TRY_CAST({expr} AS {typ}) END"


_YEAR = _digits("year", "INTEGER")
_PRICE = _digits("replace(Price, ',', '')", "BIGINT")
_KMS = _digits("replace(split_part(kms_driven, ' ', 1), ',', '')", "BIGINT")


def _reason(strict: bool) -> str:
    bad = "error('junk Price in strict mode')" if strict else "'invalid_price'"
    return f"""CASE WHEN {_YEAR} IS NULL THEN 'invalid_year'
            WHEN Price IS NOT DISTINCT FROM 'Ask For Price' THEN 'ask_for_price'
            WHEN {_PRICE} IS NULL THEN {bad}
            WHEN {_KMS} IS NULL THEN 'invalid_kms'
            WHEN fuel_type IS NULL THEN 'missing_fuel_type'
            WHEN fuel_type = 'LPG' THEN 'rare_fuel_type' END"""


NULLED_CTE = f"""nulled AS (
  SELECT listing_id, {_nulled('name')}, {_nulled('company')}, {_nulled('year')}, {_nulled('Price')},
         {_nulled('kms_driven')}, {_nulled('fuel_type')}, posted_at
  FROM car_listings)"""


def _tagged_cte(strict: bool) -> str:
    return f"""tagged AS (SELECT *, {_reason(strict)} AS reject_reason FROM nulled)"""


CLEAN_CTE = f"""clean AS (
  SELECT listing_id,
         array_to_string(string_split(name, ' ')[1:3], ' ') AS name,
         company, {_YEAR} AS year, {_PRICE} AS Price, {_KMS} AS kms_driven, fuel_type, posted_at
  FROM tagged WHERE reject_reason IS NULL)"""

PREPARED_CTE = f"""words AS (SELECT *, regexp_extract_all(name, '[^{_WS}]+') AS w FROM clean),
prepared AS (
  SELECT listing_id, name, company, year, Price, kms_driven, fuel_type, posted_at,
         CASE WHEN company = 'Maruti' AND len(w) >= 3 THEN w[3]
              WHEN len(w) >= 2 THEN w[2]
              WHEN len(w) = 1 THEN w[1] END AS model
  FROM words)"""

SPLIT_CTE = """ranked AS (
  SELECT *, row_number() OVER (ORDER BY md5('42:' || CAST(listing_id AS VARCHAR))) AS rn,
         count(*) OVER () AS n_rows
  FROM prepared),
flagged AS (SELECT * EXCLUDE (rn, n_rows), rn <= ceil(0.2 * n_rows) AS is_test FROM ranked),
train AS (SELECT * FROM flagged WHERE NOT is_test),
test AS (SELECT * FROM flagged WHERE is_test),
gm AS (SELECT avg(Price) AS g FROM train)"""

STRICT = f"WITH {NULLED_CTE},\n{_tagged_cte(True)},\n{CLEAN_CTE}"
LENIENT = f"WITH {NULLED_CTE},\n{_tagged_cte(False)}"
PREPARED = f"{STRICT},\n{PREPARED_CTE}"
SPLIT = f"{PREPARED},\n{SPLIT_CTE}"

NULL_NA_TOKENS_SQL = f"WITH {NULLED_CTE} SELECT * FROM nulled"

CLEAN_YEAR_SQL = f"""WITH {NULLED_CTE}
SELECT listing_id, name, company, {_YEAR} AS year, Price, kms_driven, fuel_type, posted_at
FROM nulled WHERE {_YEAR} IS NOT NULL"""

_AFTER_YEAR = f"""y AS (SELECT listing_id, name, company, {_YEAR} AS year, Price, kms_driven, fuel_type, posted_at
       FROM nulled WHERE {_YEAR} IS NOT NULL),
p AS (SELECT listing_id, name, company, year,
             CASE WHEN {_PRICE} IS NULL THEN error('junk Price in strict mode') ELSE {_PRICE} END AS Price,
             kms_driven, fuel_type, posted_at
      FROM y WHERE Price IS DISTINCT FROM 'Ask For Price')"""

CLEAN_PRICE_SQL = f"WITH {NULLED_CTE},\n{_AFTER_YEAR}\nSELECT * FROM p"

_AFTER_KMS = f"""{_AFTER_YEAR},
k AS (SELECT listing_id, name, company, year, Price, {_KMS} AS kms_driven, fuel_type, posted_at
      FROM p WHERE {_KMS} IS NOT NULL)"""

CLEAN_KMS_SQL = f"WITH {NULLED_CTE},\n{_AFTER_KMS}\nSELECT * FROM k"

DROP_MISSING_FUEL_SQL = f"WITH {NULLED_CTE},\n{_AFTER_KMS}\nSELECT * FROM k WHERE fuel_type IS NOT NULL"

TRUNCATE_NAME_SQL = f"""WITH {NULLED_CTE},\n{_AFTER_KMS}
SELECT listing_id, array_to_string(string_split(name, ' ')[1:3], ' ') AS name, company, year, Price,
       kms_driven, fuel_type, posted_at
FROM k WHERE fuel_type IS NOT NULL"""

DROP_RARE_FUEL_SQL = f"""WITH {NULLED_CTE},\n{_AFTER_KMS}
SELECT listing_id, array_to_string(string_split(name, ' ')[1:3], ' ') AS name, company, year, Price,
       kms_driven, fuel_type, posted_at
FROM k WHERE fuel_type IS NOT NULL AND fuel_type <> 'LPG'"""

CLEAN_LISTINGS_SQL = f"{STRICT}\nSELECT * FROM clean"


def _audit(reasons: tuple[str, ...], body: str) -> str:
    values = ", ".join(f"({i + 1}, '{r}')" for i, r in enumerate(reasons))
    return f"""{body},
rules(step, reason) AS (VALUES {values}),
totals AS (SELECT count(*) AS rows_in, count(*) FILTER (WHERE reject_reason IS NULL) AS rows_kept FROM tagged)
SELECT CAST(r.step AS INTEGER) AS step, r.reason,
       (SELECT count(*) FROM tagged t WHERE t.reject_reason = r.reason) AS rows_dropped,
       totals.rows_in, totals.rows_kept
FROM rules r, totals"""


DROP_AUDIT_SQL = _audit(("invalid_year", "ask_for_price", "invalid_kms", "missing_fuel_type", "rare_fuel_type"),
                        f"WITH {NULLED_CTE},\n{_tagged_cte(True)}")

CLEAN_LISTINGS_DROP_MODE_SQL = _audit(
    ("invalid_year", "ask_for_price", "invalid_price", "invalid_kms", "missing_fuel_type", "rare_fuel_type"),
    f"WITH {NULLED_CTE},\n{_tagged_cte(False)}")

LISTING_REJECTS_SQL = f"{LENIENT}\nSELECT * FROM tagged WHERE reject_reason IS NOT NULL"

_TUPLES = f"""{STRICT},
g AS (SELECT company, year, Price, kms_driven FROM vendor_listings),
c AS (SELECT company, year, Price, kms_driven, count(*) AS clean_count FROM clean GROUP BY ALL),
v AS (SELECT company, year, Price, kms_driven, count(*) AS golden_count FROM g GROUP BY ALL),
counts AS (
  SELECT coalesce(c.company, v.company) AS company, coalesce(c.year, v.year) AS year,
         coalesce(c.Price, v.Price) AS Price, coalesce(c.kms_driven, v.kms_driven) AS kms_driven,
         coalesce(clean_count, 0) AS clean_count, coalesce(golden_count, 0) AS golden_count
  FROM c FULL OUTER JOIN v
    ON c.company IS NOT DISTINCT FROM v.company AND c.year IS NOT DISTINCT FROM v.year
   AND c.Price IS NOT DISTINCT FROM v.Price AND c.kms_driven IS NOT DISTINCT FROM v.kms_driven)"""

GOLDEN_DIFFERENCES_SQL = f"{_TUPLES}\nSELECT * FROM counts WHERE clean_count <> golden_count"

RECONCILE_GOLDEN_SQL = f"""{_TUPLES}
SELECT (SELECT count(*) FROM clean) = (SELECT count(*) FROM g)
         AND count(*) FILTER (WHERE clean_count <> golden_count) = 0 AS match,
       (SELECT count(*) FROM clean) AS clean_rows, (SELECT count(*) FROM g) AS golden_rows,
       count(*) FILTER (WHERE clean_count <> golden_count) AS differing_tuples
FROM counts"""

EXTRACT_MODEL_SQL = f"{PREPARED}\nSELECT listing_id, name, company, model FROM prepared"

PREPARE_LISTINGS_SQL = f"{PREPARED}\nSELECT * FROM prepared"

LISTING_CARDINALITY_SQL = f"""{PREPARED}
SELECT count(*) AS rows, count(DISTINCT name) AS names, count(DISTINCT model) AS models,
       count(DISTINCT company) AS companies
FROM prepared"""

PRICE_SKEWNESS_SQL = f"""{PREPARED}
SELECT count(*) AS n, skewness(CAST(Price AS DOUBLE)) AS skew_price, skewness(ln(1 + Price)) AS skew_log_price
FROM prepared"""

BRAND_PRICE_SUMMARY_SQL = f"""{PREPARED},
g AS (SELECT avg(Price) AS g FROM prepared)
SELECT company, count(*) AS n, avg(Price) AS mean_price,
       (count(*) * avg(Price) + 10 * any_value(g.g)) / (count(*) + 10) AS encoded
FROM prepared, g WHERE company IS NOT NULL GROUP BY company"""

TRAIN_TEST_SPLIT_SQL = f"{SPLIT}\nSELECT listing_id, is_test FROM flagged"

SPLIT_SUMMARY_SQL = f"""{SPLIT}
SELECT 'train' AS split, count(*) AS rows, avg(Price) AS mean_price FROM train
UNION ALL
SELECT 'test', count(*), avg(Price) FROM test"""


def _encoding(column: str) -> str:
    return f"""{SPLIT}
SELECT {column} AS category, count(*) AS n, avg(Price) AS mean_price,
       (count(*) * avg(Price) + 10 * any_value(gm.g)) / (count(*) + 10) AS encoded, any_value(gm.g) AS global_mean
FROM train, gm WHERE {column} IS NOT NULL GROUP BY {column}"""


TARGET_ENCODE_FIT_SQL = _encoding("company")
COMPANY_ENCODING_SQL = _encoding("company")
MODEL_ENCODING_SQL = _encoding("model")

_LOOKUPS = """ce AS (SELECT company AS category, (count(*) * avg(Price) + 10 * any_value(gm.g)) / (count(*) + 10) AS encoded
       FROM train, gm WHERE company IS NOT NULL GROUP BY company),
me AS (SELECT model AS category, (count(*) * avg(Price) + 10 * any_value(gm.g)) / (count(*) + 10) AS encoded
       FROM train, gm WHERE model IS NOT NULL GROUP BY model),
vocab AS (SELECT fuel_type, CAST(row_number() OVER (ORDER BY fuel_type) AS INTEGER) AS position
          FROM (SELECT DISTINCT fuel_type FROM train WHERE fuel_type IS NOT NULL))"""

TARGET_ENCODE_APPLY_SQL = f"""{SPLIT},
{_LOOKUPS}
SELECT t.listing_id, coalesce(ce.encoded, gm.g) AS company_encoded, coalesce(me.encoded, gm.g) AS model_encoded
FROM test t CROSS JOIN gm LEFT JOIN ce ON t.company = ce.category LEFT JOIN me ON t.model = me.category"""

CATEGORY_VOCABULARY_SQL = f"{SPLIT},\n{_LOOKUPS}\nSELECT fuel_type, position FROM vocab"

FEATURE_COLUMNS_SQL = f"""{SPLIT},
{_LOOKUPS}
SELECT * FROM (VALUES (1, 'year'), (2, 'kms_driven'), (3, 'company_encoded'), (4, 'model_encoded')) b(position, name)
UNION ALL
SELECT position + 4, 'fuel_' || fuel_type FROM vocab"""

ONE_HOT_SQL = f"""{SPLIT},
{_LOOKUPS}
SELECT t.listing_id, v.fuel_type AS fuel_value,
       CASE WHEN t.fuel_type IS NOT DISTINCT FROM v.fuel_type THEN 1.0 ELSE 0.0 END AS indicator
FROM test t CROSS JOIN vocab v"""

FEATURE_MATRIX_SQL = f"""{SPLIT},
{_LOOKUPS},
fuel AS (SELECT t.listing_id,
                list(CASE WHEN t.fuel_type IS NOT DISTINCT FROM v.fuel_type THEN 1.0 ELSE 0.0 END
                     ORDER BY v.position) AS fuel
         FROM (SELECT DISTINCT listing_id, fuel_type FROM test) t CROSS JOIN vocab v GROUP BY t.listing_id)
SELECT t.listing_id, CAST(t.year AS DOUBLE) AS year, CAST(t.kms_driven AS DOUBLE) AS kms_driven,
       coalesce(ce.encoded, gm.g) AS company_encoded, coalesce(me.encoded, gm.g) AS model_encoded, f.fuel
FROM test t CROSS JOIN gm
LEFT JOIN ce ON t.company = ce.category LEFT JOIN me ON t.model = me.category
JOIN fuel f ON f.listing_id = t.listing_id"""

LOG_TARGET_SQL = f"""{SPLIT}
SELECT listing_id, Price, ln(1 + Price) AS label, exp(ln(1 + Price)) - 1 AS back FROM train"""

_REQ_VOCAB = f"""{SPLIT},
{_LOOKUPS},
validated AS (
  SELECT r.*,
         CASE WHEN company IS NULL OR company = '' THEN 'company'
              WHEN model IS NULL OR model = '' THEN 'model'
              WHEN year IS NULL OR year NOT BETWEEN 1990 AND 2026 THEN 'year'
              WHEN kms_driven IS NULL OR kms_driven NOT BETWEEN 0 AND 1000000 THEN 'kms_driven'
              WHEN fuel_type IS NULL OR fuel_type NOT IN (SELECT fuel_type FROM vocab) THEN 'fuel_type' END AS error
  FROM price_requests r)"""

VALIDATE_REQUESTS_SQL = f"{_REQ_VOCAB}\nSELECT request_id, error FROM validated"

REQUEST_ERROR_SUMMARY_SQL = f"""{_REQ_VOCAB},
kinds(error) AS (VALUES ('company'), ('model'), ('year'), ('kms_driven'), ('fuel_type'), (NULL))
SELECT k.error, (SELECT count(*) FROM validated v WHERE v.error IS NOT DISTINCT FROM k.error) AS requests
FROM kinds k"""

REQUEST_ERRORS_STREAM_SQL = REQUEST_ERROR_SUMMARY_SQL

ENCODING_FALLBACK_REQUESTS_SQL = f"""{_REQ_VOCAB},
valid AS (SELECT * FROM validated WHERE error IS NULL)
SELECT 'company' AS field, (SELECT count(*) FROM valid) AS valid_requests,
       (SELECT count(*) FROM valid WHERE company NOT IN (SELECT category FROM ce)) AS fallback
UNION ALL
SELECT 'model', (SELECT count(*) FROM valid),
       (SELECT count(*) FROM valid WHERE model NOT IN (SELECT category FROM me))"""

LOW_CONFIDENCE_FLAG_SQL = """SELECT request_id, company,
       coalesce(company IN ('Audi', 'BMW', 'Mercedes', 'Jaguar', 'Mini', 'Volvo', 'Land'), false) AS low_confidence
FROM price_requests"""

_CATALOG = """cat AS (SELECT CAST(body::JSON AS MAP(VARCHAR, VARCHAR[])) AS m FROM model_catalog),
entries AS (SELECT unnest(map_entries(m)) AS e, list_sort(map_keys(m)) AS sorted_keys FROM cat),
options AS (SELECT e.key AS company, e.value AS models,
                   CAST(list_position(sorted_keys, e.key) AS INTEGER) AS position FROM entries),
pairs AS (SELECT company, CAST(generate_subscripts(models, 1) AS INTEGER) AS position, unnest(models) AS model
          FROM options)"""

CATALOG_OPTIONS_SQL = f"WITH {_CATALOG}\nSELECT company, models, position FROM options"

SCAN_CATALOG_JSON_SQL = f"WITH {_CATALOG}\nSELECT company, position, model FROM pairs"

REQUEST_MODEL_OPTIONS_SQL = f"""WITH {_CATALOG}
SELECT r.request_id, r.company, coalesce(o.models, CAST([] AS VARCHAR[])) AS models
FROM price_requests r LEFT JOIN options o ON r.company = o.company"""

REQUEST_CATALOG_CHECK_SQL = f"""WITH {_CATALOG},
dp AS (SELECT DISTINCT company, model FROM pairs)
SELECT r.request_id, r.company, r.model, dp.company IS NOT NULL AS in_catalog
FROM price_requests r LEFT JOIN dp ON r.company = dp.company AND r.model = dp.model"""

CATALOG_FROM_LISTINGS_SQL = f"""{PREPARED}
SELECT company, coalesce(list_sort(list(DISTINCT model) FILTER (WHERE model IS NOT NULL)), CAST([] AS VARCHAR[]))
       AS models
FROM prepared WHERE company IS NOT NULL GROUP BY company"""

CATALOG_GAPS_SQL = f"""{PREPARED},
{_CATALOG},
shipped AS (SELECT DISTINCT company, model FROM pairs),
listed AS (SELECT DISTINCT company, model FROM prepared WHERE company IS NOT NULL AND model IS NOT NULL)
SELECT company, model, 'catalog_only' AS side FROM (SELECT * FROM shipped EXCEPT SELECT * FROM listed)
UNION ALL
SELECT company, model, 'listings_only' FROM (SELECT * FROM listed EXCEPT SELECT * FROM shipped)"""

DUPLICATE_LISTINGS_SQL = """SELECT listing_id, any_value(company) AS company, count(*) AS copies
FROM car_listings GROUP BY listing_id HAVING count(*) > 1"""

PRICE_BY_AGE_SQL = f"""{PREPARED}
SELECT company, CAST(year(posted_at) - year AS INTEGER) AS age, count(*) AS n, avg(Price) AS mean_price
FROM prepared WHERE posted_at IS NOT NULL AND company IS NOT NULL GROUP BY ALL"""



def _design(rows: str) -> str:
    return f"""{SPLIT},
{_LOOKUPS}
SELECT t.listing_id, t.company, t.Price, t.is_test, CAST(t.year AS DOUBLE) AS year,
       CAST(t.kms_driven AS DOUBLE) AS kms_driven,
       coalesce(ce.encoded, gm.g) AS company_encoded, coalesce(me.encoded, gm.g) AS model_encoded,
       t.fuel_type, ln(1 + t.Price) AS label
FROM {rows} t CROSS JOIN gm
LEFT JOIN ce ON t.company = ce.category LEFT JOIN me ON t.model = me.category"""


# Design rows of the least-squares fit (training split) and of every clean row,
# with the fuel type left as text; a test expands it against the vocabulary.
TRAINING_DESIGN_SQL = _design("train")
ALL_ROWS_DESIGN_SQL = _design("flagged")

# Valid price requests with their encodings, for pricing them outside Spark.
REQUEST_DESIGN_SQL = f"""{_REQ_VOCAB}
SELECT v.request_id, v.error, v.company, v.model, CAST(v.year AS DOUBLE) AS year,
       CAST(v.kms_driven AS DOUBLE) AS kms_driven,
       coalesce(ce.encoded, gm.g) AS company_encoded, coalesce(me.encoded, gm.g) AS model_encoded, v.fuel_type
FROM validated v CROSS JOIN gm
LEFT JOIN ce ON v.company = ce.category LEFT JOIN me ON v.model = me.category"""

VOCABULARY_SQL = f"{SPLIT},\n{_LOOKUPS}\nSELECT fuel_type FROM vocab ORDER BY position"

REQUEST_FEATURES_SQL = f"""{_REQ_VOCAB},
fuel AS (SELECT r.fuel_type,
                list(CASE WHEN r.fuel_type = v.fuel_type THEN 1.0 ELSE 0.0 END ORDER BY v.position) AS fuel
         FROM (SELECT DISTINCT fuel_type FROM validated WHERE error IS NULL) r CROSS JOIN vocab v
         GROUP BY r.fuel_type)
SELECT v.request_id, CAST(v.year AS DOUBLE) AS year, CAST(v.kms_driven AS DOUBLE) AS kms_driven,
       coalesce(ce.encoded, gm.g) AS company_encoded, coalesce(me.encoded, gm.g) AS model_encoded, f.fuel
FROM validated v CROSS JOIN gm
LEFT JOIN ce ON v.company = ce.category LEFT JOIN me ON v.model = me.category
JOIN fuel f ON f.fuel_type = v.fuel_type
WHERE v.error IS NULL"""




# ---- The least-squares fit, in SQL ------------------------------------------
# With an intercept and a complete set of fuel indicators, the slopes of the
# four dense features are those of the regression within fuel groups (each
# row minus its group's means).  The 4x4 normal equations are solved by
# Gaussian elimination, one CTE per step.  Each group's level is then
# mean(label) - slopes . mean(features); the least-norm split of the levels
# puts their plain (unweighted) average in the intercept and the remainders,
# which sum to zero, in the fuel coefficients.

_DENSE = ("year", "kms_driven", "company_encoded", "model_encoded")


def _elimination() -> str:
    k = len(_DENSE)
    steps = []
    prev = "normal"
    for p in range(1, k):
        cols = []
        for i in range(1, k + 1):
            for j in range(1, k + 1):
                if i > p and j >= p:
                    cols.append(f"q.a{i}{j} - q.a{i}{p} / q.a{p}{p} * q.a{p}{j} AS a{i}{j}")
                else:
                    cols.append(f"q.a{i}{j}")
            cols.append(f"q.b{i} - q.a{i}{p} / q.a{p}{p} * q.b{p} AS b{i}" if i > p else f"q.b{i}")
        steps.append(f"step{p} AS (SELECT {', '.join(cols)} FROM {prev} q)")
        prev = f"step{p}"
    src = prev
    for i in range(k, 0, -1):
        rest = " ".join(f"- q.a{i}{j} * q.s{j}" for j in range(i + 1, k + 1))
        src = f"(SELECT q.*, (q.b{i} {rest}) / q.a{i}{i} AS s{i} FROM {src} q)"
    steps.append(f"slopes AS (SELECT s1, s2, s3, s4 FROM {src} q)")
    return ",\n".join(steps)


_SUMS = ", ".join(
    [f"sum(z{i} * z{j}) AS a{i}{j}" for i in range(1, 5) for j in range(1, 5)]
    + [f"sum(z{i} * zy) AS b{i}" for i in range(1, 5)])

FIT_CTE = f"""design AS (
  SELECT t.*, CAST(t.year AS DOUBLE) AS x1, CAST(t.kms_driven AS DOUBLE) AS x2,
         coalesce(ce.encoded, gm.g) AS x3, coalesce(me.encoded, gm.g) AS x4, ln(1 + t.Price) AS y
  FROM flagged t CROSS JOIN gm
  LEFT JOIN ce ON t.company = ce.category LEFT JOIN me ON t.model = me.category),
fit_rows AS (SELECT * FROM design WHERE NOT is_test),
group_means AS (SELECT fuel_type, avg(x1) AS m1, avg(x2) AS m2, avg(x3) AS m3, avg(x4) AS m4, avg(y) AS my
                FROM fit_rows GROUP BY fuel_type),
within AS (SELECT d.x1 - g.m1 AS z1, d.x2 - g.m2 AS z2, d.x3 - g.m3 AS z3, d.x4 - g.m4 AS z4, d.y - g.my AS zy
           FROM fit_rows d JOIN group_means g ON d.fuel_type = g.fuel_type),
normal AS (SELECT {_SUMS} FROM within),
{_elimination()},
levels AS (SELECT g.fuel_type, g.my - s.s1 * g.m1 - s.s2 * g.m2 - s.s3 * g.m3 - s.s4 * g.m4 AS level
           FROM group_means g CROSS JOIN slopes s),
intercept AS (SELECT avg(level) AS b0 FROM levels),
fuel_coef AS (SELECT l.fuel_type, l.level - i.b0 AS c FROM levels l CROSS JOIN intercept i),
scored AS (
  SELECT d.*, i.b0 + s.s1 * d.x1 + s.s2 * d.x2 + s.s3 * d.x3 + s.s4 * d.x4 + coalesce(fc.c, 0) AS linear
  FROM design d CROSS JOIN slopes s CROSS JOIN intercept i LEFT JOIN fuel_coef fc ON d.fuel_type = fc.fuel_type),
holdout AS (SELECT listing_id, company, CAST(Price AS DOUBLE) AS actual, exp(linear) - 1 AS predicted
            FROM scored WHERE is_test)"""

FIT = f"{SPLIT},\n{_LOOKUPS},\n{FIT_CTE}"


def _r2(actual: str, fitted: str) -> str:
    sst = f"(var_pop({actual}) * count(*))"
    return f"""CASE WHEN count(*) < 2 THEN NULL
            WHEN {sst} = 0 THEN CASE WHEN max(abs({actual} - {fitted})) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum(({actual} - {fitted}) * ({actual} - {fitted})) / {sst} END"""


_METRICS = f"""count(*) AS n, avg(abs(actual - predicted)) AS mae, avg((actual - predicted) * (actual - predicted)) AS mse,
       sqrt(avg((actual - predicted) * (actual - predicted))) AS rmse, {_r2('actual', 'predicted')} AS r2"""

OLS_FIT_SQL = f"""{FIT}
SELECT 0 AS position, 'intercept' AS feature, b0 AS coefficient FROM intercept
UNION ALL SELECT 1, 'year', s1 FROM slopes
UNION ALL SELECT 2, 'kms_driven', s2 FROM slopes
UNION ALL SELECT 3, 'company_encoded', s3 FROM slopes
UNION ALL SELECT 4, 'model_encoded', s4 FROM slopes
UNION ALL SELECT CAST(4 + v.position AS INTEGER), 'fuel_' || v.fuel_type, fc.c
          FROM vocab v JOIN fuel_coef fc ON v.fuel_type = fc.fuel_type"""

TRAIN_R2_SQL = f"""{FIT}
SELECT count(*) AS rows, {_r2('y', 'linear')} AS r2 FROM scored WHERE NOT is_test"""

PREDICT_PRICE_SQL = f"{FIT}\nSELECT listing_id, actual, predicted FROM holdout"

REGRESSION_METRICS_SQL = f"{FIT}\nSELECT {_METRICS} FROM holdout"

EVALUATE_HOLDOUT_SQL = f"""{FIT}
SELECT count(*) AS test_rows, avg(abs(actual - predicted)) AS mae,
       avg((actual - predicted) * (actual - predicted)) AS mse,
       sqrt(avg((actual - predicted) * (actual - predicted))) AS rmse, {_r2('actual', 'predicted')} AS r2
FROM holdout"""

TRAIN_AND_EVALUATE_SQL = EVALUATE_HOLDOUT_SQL

HOLDOUT_LOG_R2_SQL = f"""{FIT}
SELECT count(*) AS n, {_r2('ln(1 + actual)', 'ln(1 + predicted)')} AS r2 FROM holdout"""

HOLDOUT_METRICS_BY_COMPANY_SQL = f"""{FIT}
SELECT company, count(*) AS n, avg(abs(actual - predicted)) AS mae,
       sqrt(avg((actual - predicted) * (actual - predicted))) AS rmse, {_r2('actual', 'predicted')} AS r2
FROM holdout GROUP BY company"""

ACTUAL_VS_PREDICTED_SQL = f"""{FIT}
SELECT listing_id, actual, predicted,
       (SELECT least(min(actual), min(predicted)) FROM holdout) AS lo,
       (SELECT greatest(max(actual), max(predicted)) FROM holdout) AS hi
FROM holdout"""

RESIDUALS_SQL = f"{FIT}\nSELECT listing_id, predicted, actual - predicted AS residual FROM holdout"

ERROR_HISTOGRAM_SQL = f"""{FIT},
res AS (SELECT actual - predicted AS r FROM holdout),
rng AS (SELECT CASE WHEN min(r) = max(r) THEN min(r) - 0.5 ELSE min(r) END AS lo,
               CASE WHEN min(r) = max(r) THEN max(r) + 0.5 ELSE max(r) END AS hi FROM res),
bins AS (SELECT CAST(b AS INTEGER) AS bin, lo + (b - 1) * (hi - lo) / 30 AS lower, lo + b * (hi - lo) / 30 AS upper,
                hi AS top FROM rng CROSS JOIN range(1, 31) t(b))
SELECT bin, lower, upper,
       (SELECT count(*) FROM res WHERE r >= lower AND (r < upper OR (bin = 30 AND r <= top))) AS count
FROM bins"""

SCORE_CLEAN_LISTINGS_SQL = f"""{FIT}
SELECT listing_id, company, model, Price, exp(linear) - 1 AS predicted, is_test FROM scored"""

SCORE_REQUESTS_SQL = f"""{FIT},
validated AS (
  SELECT r.*,
         CASE WHEN company IS NULL OR company = '' THEN 'company'
              WHEN model IS NULL OR model = '' THEN 'model'
              WHEN year IS NULL OR year NOT BETWEEN 1990 AND 2026 THEN 'year'
              WHEN kms_driven IS NULL OR kms_driven NOT BETWEEN 0 AND 1000000 THEN 'kms_driven'
              WHEN fuel_type IS NULL OR fuel_type NOT IN (SELECT fuel_type FROM vocab) THEN 'fuel_type' END AS error
  FROM price_requests r)
SELECT v.request_id, v.requested_at, v.company, v.model, v.year, v.kms_driven, v.fuel_type, v.error,
       CASE WHEN v.error IS NULL THEN exp(i.b0 + s.s1 * v.year + s.s2 * v.kms_driven
                                          + s.s3 * coalesce(ce.encoded, gm.g) + s.s4 * coalesce(me.encoded, gm.g)
                                          + coalesce(fc.c, 0)) - 1 END AS price,
       coalesce(v.company IN ('Audi', 'BMW', 'Mercedes', 'Jaguar', 'Mini', 'Volvo', 'Land'), false) AS low_confidence
FROM validated v CROSS JOIN gm CROSS JOIN slopes s CROSS JOIN intercept i
LEFT JOIN ce ON v.company = ce.category LEFT JOIN me ON v.model = me.category
LEFT JOIN fuel_coef fc ON v.fuel_type = fc.fuel_type"""

SCORE_REQUESTS_STREAM_SQL = SCORE_REQUESTS_SQL

MODEL_ROUNDTRIP_SQL = f"""WITH scored_requests AS ({SCORE_REQUESTS_SQL})
SELECT request_id, price AS price_fitted, price AS price_loaded, true AS same FROM scored_requests"""

TRAIN_PRICE_MODEL_SQL = f"""{FIT}
SELECT (SELECT count(*) FROM car_listings) AS rows_in, (SELECT count(*) FROM flagged) AS rows_kept,
       (SELECT count(*) FROM train) AS train_rows, (SELECT count(*) FROM test) AS test_rows,
       (SELECT count(*) FROM ce) AS company_categories, (SELECT count(*) FROM me) AS model_categories,
       (SELECT g FROM gm) AS global_mean, CAST(4 + (SELECT count(*) FROM vocab) AS INTEGER) AS n_features,
       (SELECT {_r2('y', 'linear')} FROM scored WHERE NOT is_test) AS train_r2,
       (SELECT count(*) FROM clean) = (SELECT count(*) FROM vendor_listings)
         AND NOT EXISTS (
           SELECT company, year, Price, kms_driven, count(*) FROM clean GROUP BY ALL
           EXCEPT SELECT company, year, Price, kms_driven, count(*) FROM vendor_listings GROUP BY ALL)
         AND NOT EXISTS (
           SELECT company, year, Price, kms_driven, count(*) FROM vendor_listings GROUP BY ALL
           EXCEPT SELECT company, year, Price, kms_driven, count(*) FROM clean GROUP BY ALL) AS golden_match"""


REQUIRE_COLUMNS_SQL = """WITH required(pos, name) AS (
  VALUES (1, 'name'), (2, 'company'), (3, 'year'), (4, 'Price'), (5, 'kms_driven'), (6, 'fuel_type'))
SELECT r.name AS "column",
       EXISTS (SELECT 1 FROM information_schema.columns c
               WHERE c.table_name = 'car_listings' AND c.column_name = r.name) AS present
FROM required r"""


# Query name -> SQL stating its result.
LISTINGS_STREAM_SQL = f"""{LENIENT},
{CLEAN_CTE},
{PREPARED_CTE}
SELECT DISTINCT ON (listing_id) listing_id, name, company, year, Price, kms_driven, fuel_type, posted_at, model
FROM prepared"""

REJECTED_LISTINGS_STREAM_SQL = f"""{LENIENT}
SELECT DISTINCT ON (listing_id) listing_id, name, company, year, Price, kms_driven, fuel_type, posted_at, reject_reason
FROM tagged WHERE reject_reason IS NOT NULL"""

BY_QUERY = {
    "null_na_tokens": NULL_NA_TOKENS_SQL,
    "clean_year": CLEAN_YEAR_SQL,
    "clean_price": CLEAN_PRICE_SQL,
    "clean_kms": CLEAN_KMS_SQL,
    "drop_missing_fuel": DROP_MISSING_FUEL_SQL,
    "truncate_name": TRUNCATE_NAME_SQL,
    "drop_rare_fuel": DROP_RARE_FUEL_SQL,
    "clean_listings": CLEAN_LISTINGS_SQL,
    "drop_audit": DROP_AUDIT_SQL,
    "clean_listings_drop_mode": CLEAN_LISTINGS_DROP_MODE_SQL,
    "listing_rejects": LISTING_REJECTS_SQL,
    "reconcile_golden": RECONCILE_GOLDEN_SQL,
    "golden_differences": GOLDEN_DIFFERENCES_SQL,
    "extract_model": EXTRACT_MODEL_SQL,
    "prepare_listings": PREPARE_LISTINGS_SQL,
    "listing_cardinality": LISTING_CARDINALITY_SQL,
    "price_skewness": PRICE_SKEWNESS_SQL,
    "brand_price_summary": BRAND_PRICE_SUMMARY_SQL,
    "train_test_split": TRAIN_TEST_SPLIT_SQL,
    "split_summary": SPLIT_SUMMARY_SQL,
    "target_encode_fit": TARGET_ENCODE_FIT_SQL,
    "company_encoding": COMPANY_ENCODING_SQL,
    "model_encoding": MODEL_ENCODING_SQL,
    "target_encode_apply": TARGET_ENCODE_APPLY_SQL,
    "category_vocabulary": CATEGORY_VOCABULARY_SQL,
    "feature_columns": FEATURE_COLUMNS_SQL,
    "one_hot": ONE_HOT_SQL,
    "feature_matrix": FEATURE_MATRIX_SQL,
    "log_target": LOG_TARGET_SQL,
    "validate_requests": VALIDATE_REQUESTS_SQL,
    "request_error_summary": REQUEST_ERROR_SUMMARY_SQL,
    "request_errors_stream": REQUEST_ERRORS_STREAM_SQL,
    "encoding_fallback_requests": ENCODING_FALLBACK_REQUESTS_SQL,
    "low_confidence_flag": LOW_CONFIDENCE_FLAG_SQL,
    "catalog_options": CATALOG_OPTIONS_SQL,
    "scan_catalog_json": SCAN_CATALOG_JSON_SQL,
    "request_model_options": REQUEST_MODEL_OPTIONS_SQL,
    "request_catalog_check": REQUEST_CATALOG_CHECK_SQL,
    "catalog_from_listings": CATALOG_FROM_LISTINGS_SQL,
    "catalog_gaps": CATALOG_GAPS_SQL,
    "require_columns": REQUIRE_COLUMNS_SQL,
    "request_features": REQUEST_FEATURES_SQL,
    "ols_fit": OLS_FIT_SQL,
    "train_r2": TRAIN_R2_SQL,
    "predict_price": PREDICT_PRICE_SQL,
    "score_clean_listings": SCORE_CLEAN_LISTINGS_SQL,
    "score_requests": SCORE_REQUESTS_SQL,
    "score_requests_stream": SCORE_REQUESTS_STREAM_SQL,
    "model_roundtrip": MODEL_ROUNDTRIP_SQL,
    "train_price_model": TRAIN_PRICE_MODEL_SQL,
    "listings_stream": LISTINGS_STREAM_SQL,
    "rejected_listings_stream": REJECTED_LISTINGS_STREAM_SQL,
    "duplicate_listings": DUPLICATE_LISTINGS_SQL,
    "price_by_age": PRICE_BY_AGE_SQL,
}
