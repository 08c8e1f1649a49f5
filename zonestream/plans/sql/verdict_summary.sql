SELECT topic, verdict, count(*) AS messages FROM verdicts GROUP BY topic, verdict
