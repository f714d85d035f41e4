"""Neural sequence models with data-parallel training on windows that stay on the executors."""
