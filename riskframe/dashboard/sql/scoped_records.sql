-- Each curated record under its domain and under 'all'.
SELECT unnest([domain, 'all']) AS scope, *
FROM curated_records
