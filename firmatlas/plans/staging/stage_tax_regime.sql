SELECT * EXCLUDE (month) FROM regime_rows WHERE month = (SELECT max(month) FROM months)
