-- uses: parsed_requests, accepted_requests
SELECT
    msg_id,
    p.reject_reason,
    a.* EXCLUDE (msg_id, received_at, reject_reason, cmcd),
    a.cmcd['sid'] AS cmcd_sid,
    a.cmcd['br'] AS cmcd_br,
    a.cmcd['bl'] AS cmcd_bl
FROM parsed_requests AS p LEFT JOIN accepted_requests AS a USING (msg_id)
