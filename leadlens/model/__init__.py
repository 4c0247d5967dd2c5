"""Lead-scoring models: feature layout, stratified splits, forests and their store."""
