SELECT address, owner AS cluster, count(*) OVER (PARTITION BY owner) AS cluster_size FROM owners
