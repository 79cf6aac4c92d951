SELECT iso_code, ano, round_even(avg(population), 0)::BIGINT AS populacao, count(*) AS readings
FROM $wide_lines
WHERE ano IS NOT NULL AND population IS NOT NULL
GROUP BY 1, 2
