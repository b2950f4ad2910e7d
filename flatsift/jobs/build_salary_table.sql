SELECT replace(kraj, '_', ' ') AS Region, sledovane_obdobi_mesicni_mzda AS AvrSalary, rok[5:8] AS "Year"
FROM raw_wages
WHERE kraj IN (SELECT replace(region_name, ' ', '_') FROM region_rules)
