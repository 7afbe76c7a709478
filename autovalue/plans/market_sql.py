"""DuckDB SQL that states what the market jobs return, on the tables' own terms: plain joins and medians."""

from __future__ import annotations

from autovalue.plans.expected_sql import FIT, PREPARED, SCORE_REQUESTS_SQL, VALIDATE_REQUESTS_SQL, SPLIT

ADS = f"{PREPARED},\nads AS (SELECT DISTINCT ON (listing_id) * FROM prepared)"

COMPARABLE_ADS_SQL = f"""{ADS},
numbered AS (SELECT *, row_number() OVER () AS n FROM price_requests)
SELECT r.request_id, count(a.listing_id) AS comparables, min(a.Price) AS lowest_price, median(a.Price) AS median_price,
       max(a.Price) AS highest_price
FROM numbered r LEFT JOIN ads a
  ON r.company = a.company AND r.model = a.model AND r.fuel_type = a.fuel_type
 AND a.year BETWEEN r.year - 1 AND r.year + 1 AND a.kms_driven BETWEEN r.kms_driven - 10000 AND r.kms_driven + 10000
GROUP BY r.n, r.request_id"""

REQUEST_PRICE_RANGES_SQL = f"""{FIT},
errors AS (SELECT company, ln(1 + actual) - ln(1 + predicted) AS e FROM holdout),
own AS (SELECT company, quantile_cont(e, 0.1) AS lo, quantile_cont(e, 0.9) AS hi, count(*) AS n
        FROM errors WHERE company IS NOT NULL GROUP BY company HAVING count(*) >= 30),
everyone AS (SELECT quantile_cont(e, 0.1) AS lo, quantile_cont(e, 0.9) AS hi, count(*) AS n FROM errors),
requests AS ({SCORE_REQUESTS_SQL})
SELECT r.request_id, r.price, (1 + r.price) * exp(coalesce(o.lo, a.lo)) - 1 AS low,
       (1 + r.price) * exp(coalesce(o.hi, a.hi)) - 1 AS high, CASE WHEN r.price IS NOT NULL THEN coalesce(o.n, a.n) END AS basis_rows
FROM requests r CROSS JOIN everyone a LEFT JOIN own o ON r.company = o.company"""

SUSPECT_PRICES_SQL = f"""{ADS},
medians AS (SELECT company, model, year, count(*) AS ads, median(Price) AS median_price
            FROM ads WHERE company IS NOT NULL AND model IS NOT NULL GROUP BY ALL HAVING count(*) >= 5)
SELECT a.listing_id, a.company, a.model, a.year, a.Price, m.ads, m.median_price
FROM ads a JOIN medians m ON a.company = m.company AND a.model = m.model AND a.year = m.year
WHERE a.Price <> m.median_price AND (a.Price >= 5 * m.median_price OR 5 * a.Price <= m.median_price)"""

PRICE_GUIDE_SQL = f"""{FIT},
ads AS (SELECT DISTINCT ON (listing_id) * FROM prepared),
cars AS (SELECT company, model, year, fuel_type, count(*) AS ads, median(kms_driven) AS typical_kms, median(Price) AS asking_price
         FROM ads WHERE company IS NOT NULL AND model IS NOT NULL GROUP BY ALL)
SELECT c.*, exp(i.b0 + s.s1 * c.year + s.s2 * c.typical_kms + s.s3 * coalesce(ce.encoded, gm.g)
                + s.s4 * coalesce(me.encoded, gm.g) + coalesce(fc.c, 0)) - 1 AS estimate
FROM cars c CROSS JOIN gm CROSS JOIN slopes s CROSS JOIN intercept i
LEFT JOIN ce ON c.company = ce.category LEFT JOIN me ON c.model = me.category
LEFT JOIN fuel_coef fc ON c.fuel_type = fc.fuel_type"""

REQUEST_DRIFT_SQL = f"""{SPLIT},
checked AS ({VALIDATE_REQUESTS_SQL.replace("SELECT request_id, error", "SELECT *")}),
sides AS (SELECT company, fuel_type, 1 AS r, 0 AS t FROM checked WHERE error IS NULL
          UNION ALL SELECT company, fuel_type, 0, 1 FROM train)
SELECT company, fuel_type, CAST(sum(r) AS BIGINT) AS requests, CAST(sum(t) AS BIGINT) AS train_rows,
       sum(r) / (SELECT sum(r) FROM sides) AS request_share, sum(t) / (SELECT sum(t) FROM sides) AS train_share,
       sum(r) / (SELECT sum(r) FROM sides) - sum(t) / (SELECT sum(t) FROM sides) AS drift
FROM sides GROUP BY company, fuel_type"""

ESTIMATE_BREAKDOWN_SQL = f"""{FIT},
means AS (SELECT avg(x1) AS m1, avg(x2) AS m2, avg(x3) AS m3, avg(x4) AS m4 FROM fit_rows),
fuel AS (SELECT avg(fc.c) AS mf FROM fit_rows r JOIN fuel_coef fc ON r.fuel_type = fc.fuel_type),
requests AS ({SCORE_REQUESTS_SQL})
SELECT r.request_id, r.price, exp(i.b0 + s.s1 * m1 + s.s2 * m2 + s.s3 * m3 + s.s4 * m4 + mf) - 1 AS average_price,
       exp(s.s1 * (r.year - m1)) AS year_factor, exp(s.s2 * (r.kms_driven - m2)) AS kms_factor,
       exp(s.s3 * (coalesce(ce.encoded, gm.g) - m3)) AS company_factor,
       exp(s.s4 * (coalesce(me.encoded, gm.g) - m4)) AS model_factor, exp(fc.c - mf) AS fuel_factor
FROM requests r CROSS JOIN means CROSS JOIN fuel CROSS JOIN gm CROSS JOIN slopes s CROSS JOIN intercept i
LEFT JOIN ce ON r.company = ce.category LEFT JOIN me ON r.model = me.category
LEFT JOIN fuel_coef fc ON r.fuel_type = fc.fuel_type
WHERE r.price IS NOT NULL"""

DAILY_ESTIMATES_STREAM_SQL = f"""{FIT},
requests AS (SELECT DISTINCT ON (request_id) * FROM ({SCORE_REQUESTS_SQL}))
SELECT CAST(requested_at AS DATE) AS day, count(*) AS requests, count(error) AS refused,
       count(*) FILTER (error IS NULL AND (ce.category IS NULL OR me.category IS NULL)) AS fallback, avg(price) AS mean_price
FROM requests r LEFT JOIN ce ON r.company = ce.category LEFT JOIN me ON r.model = me.category
GROUP BY 1"""

BY_QUERY = {
    "estimate_breakdown": ESTIMATE_BREAKDOWN_SQL,
    "daily_estimates_stream": DAILY_ESTIMATES_STREAM_SQL,
    "comparable_ads": COMPARABLE_ADS_SQL,
    "request_price_ranges": REQUEST_PRICE_RANGES_SQL,
    "suspect_prices": SUSPECT_PRICES_SQL,
    "price_guide": PRICE_GUIDE_SQL,
    "request_drift": REQUEST_DRIFT_SQL,
}
