"""Models trained on the graph: spam scoring, follow-back prediction and node embeddings."""
