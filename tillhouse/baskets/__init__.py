"""Market-basket analysis: product co-occurrence, purchase sequences and recommendations."""
