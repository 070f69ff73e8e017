"""Models trained on clicks and orders, with metrics for evaluating them on held-out days."""
