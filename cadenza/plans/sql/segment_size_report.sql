-- uses: userclusters
SELECT c.cluster_id, c.members, r.ratings, r.artists
FROM (SELECT cluster_id, count(*) AS members FROM uclusters GROUP BY cluster_id) c
JOIN (SELECT cluster_id, count(*) AS ratings, count(DISTINCT artist_idx) AS artists FROM rated GROUP BY cluster_id) r
  ON r.cluster_id = c.cluster_id
