SELECT n.town_key, neighbour_key, actives FROM bridge_neighbours n JOIN case_towns t ON t.town_key = n.neighbour_key
