"""Models trained on earlier trips and evaluated on later ones."""
