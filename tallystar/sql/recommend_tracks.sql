WITH bought AS (
    SELECT DISTINCT user_id, track_id FROM ({typed_fact}) f WHERE user_id IS NOT NULL AND track_id IS NOT NULL
), scored AS (
    SELECT user_id, other_track_id AS track_id, CAST(sum(orders_together) AS BIGINT) AS score, count(*) AS based_on
    FROM bought JOIN ({tracks_bought_together}) partners USING (track_id) GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, track_id) AS rank
    FROM scored ANTI JOIN bought USING (user_id, track_id)
)
SELECT user_id, rank, track_id, score, based_on FROM ranked WHERE rank <= 10
