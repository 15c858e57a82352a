"""Predict whether a learner will struggle with a topic: features, training, model registry and inference."""
