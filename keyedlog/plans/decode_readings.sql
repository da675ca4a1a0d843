-- Usable readings with their 8-byte values decoded.
WITH records AS (
    SELECT DISTINCT key, value, partition, "offset", "timestamp" FROM number_readings
), usable AS (
    SELECT key, CASE WHEN octet_length(value) = 8 THEN
                (CASE WHEN ('0x' || hex(value))::UBIGINT >= 9223372036854775808
                      THEN ('0x' || hex(value))::UBIGINT::HUGEINT - 18446744073709551616
                      ELSE ('0x' || hex(value))::UBIGINT::HUGEINT END)::BIGINT END AS value, partition, "offset", "timestamp"
    FROM records WHERE key IS NOT NULL AND octet_length(value) = 8
)
SELECT key, value, partition, "offset", "timestamp" FROM usable
