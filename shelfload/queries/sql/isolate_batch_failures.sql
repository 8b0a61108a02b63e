SELECT * FROM source_batches
