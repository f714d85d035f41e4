"""DuckDB reference queries for selected jobs, written for clarity rather than scalability."""

NEAREST_EMBEDDINGS_SQL = """
WITH cells AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS place, unnest(embedding)::DOUBLE AS x
    FROM embeddings
), usable AS (
    SELECT vec_id, place, floor(1024 * CASE WHEN isfinite(x) THEN x END)::BIGINT AS component
    FROM cells WHERE vec_id NOT IN (SELECT vec_id FROM cells WHERE x IS NULL OR NOT isfinite(x))
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, sum(q.component * v.component)::BIGINT AS score
    FROM usable q JOIN usable v ON q.place = v.place
    WHERE q.vec_id % 100 = 0 AND q.vec_id <> v.vec_id
    GROUP BY q.vec_id, v.vec_id
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 10
"""

NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 1) + 1),
        lambda i: array_to_string(words[i:i + 3], ' '))) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY a.doc_id, b.doc_id
), links AS (
    SELECT one, other FROM common
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 80 * (a.n_shingles + b.n_shingles - n)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""

CONVERSATION_DIGESTS_SQL = r"""
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn) AS whole,
        string_agg(CASE WHEN role = 'assistant' THEN text ELSE '' END, '' ORDER BY turn) AS loss,
        sum(24 + length(role) + length(text) + len(regexp_extract_all(text, '<\\*\|'))) AS chars
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(whole) AS turns_sha256, length(loss) AS loss_chars,
    sha256(loss) AS loss_sha256, chars::BIGINT AS formatted_chars
FROM joined
"""

_KMEANS_ASSIGN_SQL = """
members_{n} AS MATERIALIZED (
    SELECT vec_id, vector, cluster,
        list_sum(list_transform(vector, lambda x, i: (x - centroid[i]) * (x - centroid[i])))::BIGINT
            AS distance
    FROM vectors, centroids_{n}
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)"""
_KMEANS_UPDATE_SQL = """
centroids_{next} AS MATERIALIZED (
    SELECT cluster, coalesce(moved, centroid) AS centroid FROM centroids_{n} LEFT JOIN (
        SELECT cluster, list(mean ORDER BY place) AS moved FROM (
            SELECT cluster, place, floor(sum(vector[place]) / count(*))::BIGINT AS mean
            FROM members_{n}, range(1, 65) AS places(place) GROUP BY cluster, place
        ) GROUP BY cluster
    ) USING (cluster)
)"""
_KMEANS_ITERATIONS_SQL = "".join(
    f"{_KMEANS_ASSIGN_SQL},{_KMEANS_UPDATE_SQL},".format(n=n, next=n + 1)
    for n in range(5)
)

EMBEDDING_CLUSTERS_SQL = f"""
WITH usable AS MATERIALIZED (
    SELECT vec_id, embedding FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
), vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS vector
    FROM usable
), centroids_0 AS (
    SELECT (row_number() OVER (ORDER BY sha256('2:' || vec_id)) - 1)::INT AS cluster,
        vector AS centroid
    FROM vectors QUALIFY cluster < 40
), {_KMEANS_ITERATIONS_SQL} {_KMEANS_ASSIGN_SQL.format(n=5)}
SELECT vec_id, cluster, distance,
    (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia,
    sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM members_5 JOIN centroids_5 USING (cluster)
"""

NEAR_DUPLICATE_EMBEDDINGS_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id AS one, b.vec_id AS other FROM usable a, usable b
    WHERE CASE WHEN a.vec_id <> b.vec_id AND len(a.vector) = len(b.vector)
        THEN list_cosine_similarity(a.vector, b.vector) >= 0.95 END
), reach AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION SELECT vec_id, other FROM reach JOIN links ON one = reached
)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
    min(reached) AS component_id, min(reached) = vec_id AS kept
FROM reach GROUP BY vec_id
"""
