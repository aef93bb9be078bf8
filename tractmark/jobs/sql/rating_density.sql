WITH shape AS (
    SELECT list(r) AS ratings, min(r) AS low, max(r) AS high,
        least(stddev_samp(r), nullif((quantile_cont(r, 0.75) - quantile_cont(r, 0.25)) / 1.34, 0))
            * 0.9 * pow(count(*), -0.2) AS bandwidth
    FROM (SELECT postgis_rating AS r FROM build_comparison WHERE postgis_rating IS NOT NULL)
), curve AS (
    SELECT grid_no::INT AS grid_no, low + (high - low) * grid_no / 511 AS rating, bandwidth, ratings
    FROM (SELECT *, unnest(range(512)) AS grid_no FROM shape WHERE low < high)
), heights AS (
    SELECT *, list_avg(list_transform(ratings, lambda r: exp(-pow((rating - r) / bandwidth, 2) / 2)))
        / bandwidth / sqrt(2 * pi()) AS height
    FROM curve
)
SELECT grid_no, rating, if(height < 1e-12, 0, height) AS density, bandwidth FROM heights
