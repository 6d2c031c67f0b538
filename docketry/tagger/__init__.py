"""The entity tagger: training, model selection, persistence and inference."""
