SELECT * FROM mine_graph
