-- uses: flat_decisions, valid_orders
SELECT 'decision' AS event_type, * EXCLUDE (thousandths, mildness) FROM flat_decisions
UNION ALL BY NAME
SELECT 'enforcement_action' AS event_type, * EXCLUDE (expires_at) FROM valid_orders
