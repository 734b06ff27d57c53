"""DataFrame-to-DataFrame operators: enrichment, sales, quality, marts, training, serving."""
