-- uses: pair_frequency
SELECT * FROM pair_frequency
