SELECT TIMESTAMPTZ '2024-02-01 00:45:00+00' AS t
