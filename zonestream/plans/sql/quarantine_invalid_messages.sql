SELECT topic, "partition", "offset", "timestamp", payload, verdict FROM verdicts WHERE verdict <> 'ok'
