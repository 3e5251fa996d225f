"""Build prompts, call a language model and track its replies."""
