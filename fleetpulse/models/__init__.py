"""Models trained on silver events and daily device KPIs."""
