"""Column -> Column building blocks: cleaning, measures, masks, event-log fields."""
