-- uses: decision_log=stored_and_live_decisions, session_details
SELECT * FROM session_details
