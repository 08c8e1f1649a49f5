SELECT topic, "partition", "offset", verdict FROM verdicts
