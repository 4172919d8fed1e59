"""Grade items A to E for nutrition, and relate the grades to prices and sales."""
