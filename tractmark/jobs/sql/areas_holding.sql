-- Seen from a point, the edges of a ring around it add up to a full turn, and those of any other
-- ring to none. Offsets from the point are taken in the plane that touches the sphere there.
WITH spots AS (
    SELECT DISTINCT lat, lon FROM {0} WHERE abs(lat) <= 90 AND abs(lon) <= 180
), nearby AS (
    SELECT s.lat, s.lon, r.* EXCLUDE (ring),
        list_transform(r.ring, lambda v: struct_pack(
            x := cos(radians(v.lat)) * sin(radians(v.lon - s.lon)),
            y := sin(radians(v.lat - s.lat))
                + 2 * sin(radians(s.lat)) * cos(radians(v.lat)) * pow(sin(radians(v.lon - s.lon) / 2), 2)
        )) AS offsets
    FROM spots s
    JOIN area_rings r
        ON floor(s.lat) = r.degree AND s.lat BETWEEN r.south AND r.north AND s.lon BETWEEN r.west AND r.east
    WHERE r.layer LIKE {1}
), sides AS (
    SELECT * EXCLUDE (offsets), unnest(offsets[1:-2]) AS a, unnest(offsets[2:]) AS b FROM nearby
), turns AS (
    SELECT lat, lon, layer, geoid, polygon_no, ring_no,
        abs(sum(atan2(a.x * b.y - a.y * b.x, a.x * b.x + a.y * b.y))) > pi() AS is_around,
        bool_or(a.x * b.x + a.y * b.y <= 0
                AND abs(a.x * b.y - a.y * b.x) <= 1e-14 * (abs(a.x - b.x) + abs(a.y - b.y))) AS is_on
    FROM sides GROUP BY ALL
)
SELECT DISTINCT lat, lon, layer, geoid
FROM turns
GROUP BY lat, lon, layer, geoid, polygon_no
HAVING bool_or(is_on) OR (bool_or(is_around AND ring_no = 1) AND NOT bool_or(is_around AND ring_no > 1))
