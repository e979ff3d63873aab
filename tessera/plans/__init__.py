"""The jobs of each data set: sales, football, articles, energy and the weekend model."""
