WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT vec_id, [floor(256 * entry::DOUBLE)::BIGINT FOR entry IN embedding] AS vector
    FROM (
        FROM embeddings
        WHERE len(embedding) = 64 AND len([entry FOR entry IN embedding IF isfinite(entry)]) = 64)
), centroids(moves, cluster, centroid) AS (
    SELECT 0, row_number() OVER (ORDER BY sha256('2:' || vec_id)) - 1 AS cluster, vector
    FROM vectors QUALIFY cluster < 40
    UNION ALL
    SELECT moves + 1, cluster, list(mean ORDER BY place)
    FROM (
        SELECT moves, cluster, place,
            coalesce(floor(avg(vector[place]) FILTER (is_nearest))::BIGINT, any_value(centroid[place])) AS mean
        FROM (
            SELECT *, 1 = row_number() OVER (
                PARTITION BY vec_id
                ORDER BY list_sum([(pair[1] - pair[2]) ** 2 FOR pair IN list_zip(vector, centroid)]), cluster
            ) AS is_nearest
            FROM centroids, vectors WHERE moves < 5
        ), range(1, 65) AS places(place)
        GROUP BY moves, cluster, place)
    GROUP BY moves, cluster
)
SELECT vec_id, cluster::INT AS cluster, distance,
    (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia, (sum(distance) OVER ())::BIGINT AS inertia,
    sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM (
    SELECT *, list_sum([(pair[1] - pair[2]) ** 2 FOR pair IN list_zip(vector, centroid)])::BIGINT AS distance
    FROM centroids, vectors WHERE moves = 5
    QUALIFY 1 = row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster))
