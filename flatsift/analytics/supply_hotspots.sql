WITH RECURSIVE cells AS (
    SELECT cell_x, cell_y, sum(listings)::BIGINT AS listings FROM price_map_grid GROUP BY ALL
), dense AS (
    SELECT * FROM cells WHERE listings > (SELECT avg(listings) FROM cells)
), reach (cell_x, cell_y, x, y, n) AS (
    SELECT cell_x, cell_y, cell_x, cell_y, listings FROM dense
    UNION
    SELECT r.cell_x, r.cell_y, d.cell_x, d.cell_y, d.listings
    FROM reach r JOIN dense d ON d.cell_x BETWEEN r.x - 1 AND r.x + 1 AND d.cell_y BETWEEN r.y - 1 AND r.y + 1
)
SELECT
    cell_x,
    cell_y,
    listings,
    min(x) AS hotspot_x,
    first(y ORDER BY x, y) AS hotspot_y,
    count(*) AS hotspot_cells,
    sum(n)::BIGINT AS hotspot_listings
FROM dense JOIN reach USING (cell_x, cell_y)
GROUP BY ALL
