-- Every text record once, unchanged.
SELECT DISTINCT key, value, partition, "offset", "timestamp" FROM text_lines
