"""DataFrame operators: cleaning, preparation, weather roll-ups and reports."""
