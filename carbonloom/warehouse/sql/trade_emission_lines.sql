SELECT line_no, iso_code, 1::BIGINT AS gas_id, year AS ano,
       if(isnan(trade_co2), NULL, trade_co2) AS comercio_co2,
       if(isnan(consumption_co2), NULL, consumption_co2) AS consumo_co2
FROM raw_co2
WHERE iso_code IS NOT NULL AND year IS NOT NULL AND coalesce(comercio_co2, consumo_co2) IS NOT NULL
