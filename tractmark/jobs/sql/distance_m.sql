-- The angle between two points from its sine and cosine; null unless both are in range.
CASE WHEN abs({0}) <= 90 AND abs({1}) <= 180 AND abs({2}) <= 90 AND abs({3}) <= 180 THEN
    6371010 * atan2(
        sqrt(
            pow(cos(radians({2})) * sin(radians({3} - {1})), 2)
            + pow(sin(radians({2} - {0}))
                  + 2 * sin(radians({0})) * cos(radians({2})) * pow(sin(radians({3} - {1}) / 2), 2), 2)
        ),
        sin(radians({0})) * sin(radians({2}))
        + cos(radians({0})) * cos(radians({2})) * cos(radians({3} - {1}))
    )
END
