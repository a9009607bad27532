"""Country and city data: XML import, SQL export and relationships between locations."""
