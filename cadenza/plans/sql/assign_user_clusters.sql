-- uses: userclusters
SELECT user_id, cluster_id, distance FROM uassign
