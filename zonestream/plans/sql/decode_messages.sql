SELECT payload AS value, "timestamp" FROM msg WHERE topic = 'temperature_humidity'
