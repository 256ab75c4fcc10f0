FROM attributes
