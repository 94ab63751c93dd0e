WITH places AS (
    SELECT DISTINCT airport_id, latitude::DOUBLE AS lat, longitude::DOUBLE AS lon
    FROM airport_geo
    WHERE airport_id IN (SELECT airport_id FROM airport) AND abs(latitude) <= 90 AND abs(longitude) <= 180
),
distances AS (
    SELECT a.airport_id, b.airport_id AS alternate_id,
           min(2 * 6371 * asin(least(1, sqrt(pow(sin(radians(a.lat - b.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2))))) AS distance_km
    FROM places a JOIN places b ON a.airport_id <> b.airport_id
    GROUP BY ALL
)
SELECT airport_id, row_number() OVER (PARTITION BY airport_id ORDER BY distance_km, alternate_id)::INT AS rank, alternate_id, distance_km
FROM distances
QUALIFY rank <= 3
