-- Each curated record as a candidate for both ends; the lowest extremity is the most extreme.
SELECT
    *,
    unnest(['high', 'low']) AS side,
    unnest([-automation_risk_pct, automation_risk_pct]) AS extremity
FROM curated_records
