-- uses: parsed_requests
SELECT * FROM parsed_requests WHERE reject_reason IS NULL
