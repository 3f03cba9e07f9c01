SELECT * FROM gain_pieces
