-- uses: layer_digest_over_loaded_bronze
SELECT * FROM layer_digest_over_loaded_bronze
