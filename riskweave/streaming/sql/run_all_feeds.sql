SELECT 'risk_score_feed' AS job, count(*) AS delivered, count(DISTINCT customer) AS emails FROM risk_events
UNION ALL
SELECT 'birth_year_feed', count(*), count(DISTINCT email) FROM records WHERE filled = 4
UNION ALL
SELECT 'risk_result_feed', count(*), count(DISTINCT key) FROM result_messages WHERE source = 'risk_topic'
