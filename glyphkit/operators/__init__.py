"""DataFrame-to-DataFrame operators: images, labels, datasets, profiling, symbols, scoring,
models, experiment tables and the parameter search runner."""
