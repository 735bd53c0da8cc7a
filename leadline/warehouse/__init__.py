"""Jobs that create, load, maintain, audit and publish the warehouse."""
