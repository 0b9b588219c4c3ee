-- uses: flat_decisions
SELECT * EXCLUDE (thousandths, mildness)
FROM flat_decisions
WHERE ts <= TIMESTAMPTZ '2024-01-31 14:30:00+00'
