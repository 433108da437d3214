"""DataFrame -> DataFrame building blocks of the tariff panels."""
