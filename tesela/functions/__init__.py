"""``Column`` builders for text and trip data."""
