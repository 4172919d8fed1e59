-- uses: ranked_pairs
SELECT * EXCLUDE (total_revenue) FROM ranked_pairs WHERE pair_rank <= 10
