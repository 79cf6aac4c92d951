SELECT file_name, file_line, status,
       c['iso_code'] AS iso_code, c['country'] AS country, c['year']::INT AS year,
       c['population']::DOUBLE AS population, c['gdp']::DOUBLE AS gdp,
       c['biofuel_consumption']::DOUBLE AS biofuel_consumption,
       c['biofuel_electricity']::DOUBLE AS biofuel_electricity,
       c['coal_consumption']::DOUBLE AS coal_consumption,
       c['coal_production']::DOUBLE AS coal_production,
       c['coal_electricity']::DOUBLE AS coal_electricity,
       c['gas_consumption']::DOUBLE AS gas_consumption,
       c['gas_production']::DOUBLE AS gas_production,
       c['gas_electricity']::DOUBLE AS gas_electricity,
       c['hydro_consumption']::DOUBLE AS hydro_consumption,
       c['hydro_electricity']::DOUBLE AS hydro_electricity,
       c['nuclear_consumption']::DOUBLE AS nuclear_consumption,
       c['nuclear_electricity']::DOUBLE AS nuclear_electricity,
       c['oil_consumption']::DOUBLE AS oil_consumption,
       c['oil_production']::DOUBLE AS oil_production,
       c['oil_electricity']::DOUBLE AS oil_electricity,
       c['solar_consumption']::DOUBLE AS solar_consumption,
       c['solar_electricity']::DOUBLE AS solar_electricity,
       c['wind_consumption']::DOUBLE AS wind_consumption,
       c['wind_electricity']::DOUBLE AS wind_electricity,
       c['other_renewable_consumption']::DOUBLE AS other_renewable_consumption,
       c['other_renewable_electricity']::DOUBLE AS other_renewable_electricity
FROM (
    SELECT file_name, file_line, status,
           map_from_entries(list((name, text)) FILTER (status = 'ok')) AS c
    FROM $energy_csv_cells
    GROUP BY 1, 2, 3
)
