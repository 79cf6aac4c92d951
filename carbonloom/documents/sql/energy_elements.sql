SELECT *,
       if(fonte_energia IN ('Biofuel', 'Hydro', 'Solar', 'Wind'), coalesce(consumo, 0), 0)
           AS renewable,
       if(fonte_energia IN ('Coal', 'Gas', 'Oil'), coalesce(consumo, 0), 0) AS fossil
FROM (SELECT _id, nome AS pais, unnest(energia, recursive := true) FROM country_docs)
